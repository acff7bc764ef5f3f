-- Profiles no write reaches, with the reason.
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
)
SELECT t.userid, t.username,
       CASE WHEN NOT EXISTS (SELECT 1 FROM legacy_users m WHERE m.new_id = t.userid) THEN 'no_mapping'
            WHEN NOT EXISTS (SELECT 1 FROM legacy_users m JOIN profile_fields a ON a.legacy_id = m.legacy_id
                             WHERE m.new_id = t.userid) THEN 'no_attributes'
            ELSE 'unrouted_only' END AS reason
FROM work_profiles t
WHERE NOT EXISTS (SELECT 1 FROM writes w WHERE w.userid = t.userid AND w.username = t.username)
