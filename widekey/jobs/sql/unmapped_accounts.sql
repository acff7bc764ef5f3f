-- Legacy accounts with attribute rows but no crosswalk row.
WITH d AS (SELECT DISTINCT legacy_id, field_id, value, seq, loaded_at FROM profile_fields)
SELECT d.legacy_id, count(*) AS row_count,
       count(*) FILTER (WHERE c.target_col IS NOT NULL) AS routed_rows,
       min(d.loaded_at) AS first_loaded_at, max(d.loaded_at) AS last_loaded_at
FROM d
LEFT JOIN field_catalog c ON c.field_id = d.field_id
WHERE d.legacy_id NOT IN (SELECT legacy_id FROM legacy_users)
GROUP BY d.legacy_id
