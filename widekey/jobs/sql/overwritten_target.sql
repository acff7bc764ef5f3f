-- The target after the overwrite migration.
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
last_write AS (
    SELECT * FROM (
        SELECT w.*, row_number() OVER (PARTITION BY userid, username ORDER BY legacy_id DESC, seq DESC) AS rn,
               count(*) OVER (PARTITION BY userid, username) AS writes
        FROM writes w
    ) WHERE rn = 1
)
SELECT t.userid, t.username,
       CASE WHEN lw.userid IS NULL THEN t.department WHEN lw.target_col = 'department' THEN lw.value END AS department,
       CASE WHEN lw.userid IS NULL THEN t.hiredate WHEN lw.target_col = 'hiredate' THEN lw.value END AS hiredate,
       CASE WHEN lw.userid IS NULL THEN t.expertise WHEN lw.target_col = 'expertise' THEN lw.value END AS expertise,
       CASE WHEN lw.userid IS NULL THEN t.company WHEN lw.target_col = 'company' THEN lw.value END AS company,
       CASE WHEN lw.userid IS NULL THEN t.jobtitle WHEN lw.target_col = 'jobtitle' THEN lw.value END AS jobtitle,
       CASE WHEN lw.userid IS NULL THEN t.address WHEN lw.target_col = 'address' THEN lw.value END AS address,
       t.creationdate, t.lastupdated
FROM work_profiles t
LEFT JOIN last_write lw ON lw.userid = t.userid AND lw.username = t.username
