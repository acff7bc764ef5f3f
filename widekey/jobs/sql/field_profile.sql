-- Volume, accounts, null, empty and padded values and longest value per field id.
WITH d AS (SELECT DISTINCT legacy_id, field_id, value, seq, loaded_at FROM profile_fields)
SELECT d.field_id, any_value(c.attr_name) AS attr_name, any_value(c.target_col) AS target_col,
       count(*) AS row_count,
       count(DISTINCT d.legacy_id) AS legacy_ids,
       count(*) FILTER (WHERE d.value IS NULL) AS null_values,
       count(*) FILTER (WHERE d.value = '') AS empty_values,
       count(*) FILTER (WHERE length(d.value) > 0
                        AND (left(d.value, 1) IN (' ', chr(9), chr(13), chr(10))
                             OR right(d.value, 1) IN (' ', chr(9), chr(13), chr(10)))) AS padded_values,
       CAST(max(length(d.value)) AS INTEGER) AS max_length
FROM d
LEFT JOIN field_catalog c ON c.field_id = d.field_id
GROUP BY d.field_id
