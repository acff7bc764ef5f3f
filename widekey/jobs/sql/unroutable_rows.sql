-- Unroutable attribute rows of paired legacy accounts, once per source row.
WITH pairs AS (
    SELECT m.legacy_id, m.new_id, p.userid, p.username, p.creationdate, p.lastupdated
    FROM legacy_users m
    JOIN work_profiles p ON p.userid = m.new_id
),
unrouted AS (
    SELECT DISTINCT a.legacy_id, a.seq, a.field_id, a.value, a.loaded_at, c.attr_name
    FROM profile_fields a
    LEFT JOIN field_catalog c ON c.field_id = a.field_id
    WHERE (a.field_id IS NULL OR c.target_col IS NULL)
      AND a.legacy_id IN (SELECT legacy_id FROM pairs)
)
SELECT legacy_id, seq, field_id, value, loaded_at, attr_name FROM unrouted
