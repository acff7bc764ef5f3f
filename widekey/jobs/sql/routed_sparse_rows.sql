-- Each routable attribute row as a sparse wide row.
WITH routed AS (
    SELECT a.legacy_id, a.field_id, a.value, a.seq, a.loaded_at, c.target_col
    FROM profile_fields a
    JOIN field_catalog c ON c.field_id = a.field_id
    WHERE c.target_col IS NOT NULL
)
SELECT legacy_id, seq, field_id,
       CASE WHEN target_col = 'department' THEN value END AS department,
       CASE WHEN target_col = 'hiredate' THEN value END AS hiredate,
       CASE WHEN target_col = 'expertise' THEN value END AS expertise,
       CASE WHEN target_col = 'company' THEN value END AS company,
       CASE WHEN target_col = 'jobtitle' THEN value END AS jobtitle,
       CASE WHEN target_col = 'address' THEN value END AS address
FROM routed
