-- Every write in the target's shape, with carried dates.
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
SELECT userid, username,
       CASE WHEN target_col = 'department' THEN value END AS department,
       CASE WHEN target_col = 'hiredate' THEN value END AS hiredate,
       CASE WHEN target_col = 'expertise' THEN value END AS expertise,
       CASE WHEN target_col = 'company' THEN value END AS company,
       CASE WHEN target_col = 'jobtitle' THEN value END AS jobtitle,
       CASE WHEN target_col = 'address' THEN value END AS address,
       creationdate, lastupdated, legacy_id, seq
FROM writes
