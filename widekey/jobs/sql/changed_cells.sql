-- Attribute cells whose value the patch changes.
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
cell_last AS (
    SELECT userid, username, target_col, value FROM (
        SELECT userid, username, target_col, value,
               row_number() OVER (PARTITION BY userid, username, target_col
                                  ORDER BY legacy_id DESC, seq DESC) AS rn
        FROM writes
    ) WHERE rn = 1
),
cells AS (
    SELECT userid, username,
           count(*) FILTER (WHERE target_col = 'department') > 0 AS has_department,
           max(value) FILTER (WHERE target_col = 'department') AS new_department,
           count(*) FILTER (WHERE target_col = 'hiredate') > 0 AS has_hiredate,
           max(value) FILTER (WHERE target_col = 'hiredate') AS new_hiredate,
           count(*) FILTER (WHERE target_col = 'expertise') > 0 AS has_expertise,
           max(value) FILTER (WHERE target_col = 'expertise') AS new_expertise,
           count(*) FILTER (WHERE target_col = 'company') > 0 AS has_company,
           max(value) FILTER (WHERE target_col = 'company') AS new_company,
           count(*) FILTER (WHERE target_col = 'jobtitle') > 0 AS has_jobtitle,
           max(value) FILTER (WHERE target_col = 'jobtitle') AS new_jobtitle,
           count(*) FILTER (WHERE target_col = 'address') > 0 AS has_address,
           max(value) FILTER (WHERE target_col = 'address') AS new_address
    FROM cell_last
    GROUP BY userid, username
),
patched AS (
SELECT t.userid, t.username,
       CASE WHEN coalesce(x.has_department, false) THEN x.new_department ELSE t.department END AS department,
       CASE WHEN coalesce(x.has_hiredate, false) THEN x.new_hiredate ELSE t.hiredate END AS hiredate,
       CASE WHEN coalesce(x.has_expertise, false) THEN x.new_expertise ELSE t.expertise END AS expertise,
       CASE WHEN coalesce(x.has_company, false) THEN x.new_company ELSE t.company END AS company,
       CASE WHEN coalesce(x.has_jobtitle, false) THEN x.new_jobtitle ELSE t.jobtitle END AS jobtitle,
       CASE WHEN coalesce(x.has_address, false) THEN x.new_address ELSE t.address END AS address,
       t.creationdate, t.lastupdated
FROM work_profiles t
LEFT JOIN cells x ON x.userid = t.userid AND x.username = t.username
),
stored_cells AS (
SELECT userid, username, 'department' AS column_name, department AS stored_value FROM work_profiles
UNION ALL
SELECT userid, username, 'hiredate' AS column_name, hiredate AS stored_value FROM work_profiles
UNION ALL
SELECT userid, username, 'expertise' AS column_name, expertise AS stored_value FROM work_profiles
UNION ALL
SELECT userid, username, 'company' AS column_name, company AS stored_value FROM work_profiles
UNION ALL
SELECT userid, username, 'jobtitle' AS column_name, jobtitle AS stored_value FROM work_profiles
UNION ALL
SELECT userid, username, 'address' AS column_name, address AS stored_value FROM work_profiles
),
patch_cells AS (
SELECT userid, username, 'department' AS column_name, department AS patch_value FROM patched
UNION ALL
SELECT userid, username, 'hiredate' AS column_name, hiredate AS patch_value FROM patched
UNION ALL
SELECT userid, username, 'expertise' AS column_name, expertise AS patch_value FROM patched
UNION ALL
SELECT userid, username, 'company' AS column_name, company AS patch_value FROM patched
UNION ALL
SELECT userid, username, 'jobtitle' AS column_name, jobtitle AS patch_value FROM patched
UNION ALL
SELECT userid, username, 'address' AS column_name, address AS patch_value FROM patched
)
SELECT s.userid, s.username, s.column_name, s.stored_value AS old_value, p.patch_value AS new_value
FROM stored_cells s
JOIN patch_cells p USING (userid, username, column_name)
WHERE s.stored_value IS DISTINCT FROM p.patch_value
