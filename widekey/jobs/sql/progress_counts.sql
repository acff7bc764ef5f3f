-- One row of migration counts.
WITH pairs AS (
    SELECT m.legacy_id, m.new_id, p.userid, p.username, p.creationdate, p.lastupdated
    FROM legacy_users m
    JOIN work_profiles p ON p.userid = m.new_id
),
routed AS (
    SELECT a.legacy_id, a.field_id, a.value, a.seq, a.loaded_at, c.target_col
    FROM profile_fields a
    JOIN field_catalog c ON c.field_id = a.field_id
    WHERE c.target_col IS NOT NULL
),
writes AS (
    SELECT p.userid, p.username, p.creationdate, p.lastupdated,
           r.legacy_id, r.seq, r.field_id, r.value, r.target_col
    FROM pairs p
    JOIN routed r ON r.legacy_id = p.legacy_id
),
unrouted AS (
    SELECT DISTINCT a.legacy_id, a.seq, a.field_id, a.value, a.loaded_at, c.attr_name
    FROM profile_fields a
    LEFT JOIN field_catalog c ON c.field_id = a.field_id
    WHERE (a.field_id IS NULL OR c.target_col IS NULL)
      AND a.legacy_id IN (SELECT legacy_id FROM pairs)
)
SELECT (SELECT count(*) FROM legacy_users) AS mapping_rows,
       (SELECT count(*) FROM pairs) AS pairs,
       (SELECT count(*) FROM legacy_users m
        WHERE m.new_id IS NULL OR NOT EXISTS (SELECT 1 FROM work_profiles p WHERE p.userid = m.new_id)) AS unmatched_rows,
       (SELECT count(*) FROM writes) AS writes,
       (SELECT count(*) FROM (SELECT DISTINCT userid, username FROM writes)) AS touched_profiles,
       (SELECT count(DISTINCT seq) FROM unrouted) AS unrouted_rows
