-- Writes, profiles written and legacy accounts writing, per routed field.
WITH pairs AS (
    SELECT m.legacy_id, p.userid, p.username
    FROM legacy_users m
    JOIN work_profiles p ON p.userid = m.new_id
),
writes AS (
    SELECT p.userid, p.username, a.legacy_id, a.field_id, c.target_col
    FROM pairs p
    JOIN profile_fields a ON a.legacy_id = p.legacy_id
    JOIN field_catalog c ON c.field_id = a.field_id
    WHERE c.target_col IS NOT NULL
)
SELECT field_id, any_value(target_col) AS target_col, count(*) AS writes,
       count(DISTINCT (userid, username)) AS profiles, count(DISTINCT legacy_id) AS legacy_ids
FROM writes
GROUP BY field_id
