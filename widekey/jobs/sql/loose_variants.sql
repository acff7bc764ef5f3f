-- Per field, distinct values, distinct trimmed lower-case values and those spelt more than one way.
WITH d AS (
    SELECT DISTINCT legacy_id, field_id, value, seq, loaded_at FROM profile_fields
    WHERE field_id IS NOT NULL AND value IS NOT NULL
),
per_loose AS (
    SELECT field_id, lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS loose, count(DISTINCT value) AS spellings
    FROM d
    GROUP BY field_id, loose
)
SELECT field_id, CAST(sum(spellings) AS BIGINT) AS distinct_values, count(*) AS loose_values,
       count(*) FILTER (WHERE spellings > 1) AS variant_groups
FROM per_loose
GROUP BY field_id
