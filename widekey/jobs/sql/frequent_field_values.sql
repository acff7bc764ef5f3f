-- The five most frequent values of each field.
WITH d AS (SELECT DISTINCT legacy_id, field_id, value, seq, loaded_at FROM profile_fields)
SELECT field_id, CAST(value_rank AS INTEGER) AS value_rank, value, row_count FROM (
    SELECT field_id, value, count(*) AS row_count,
           row_number() OVER (PARTITION BY field_id ORDER BY count(*) DESC, value ASC) AS value_rank
    FROM d
    WHERE field_id IS NOT NULL AND value IS NOT NULL
    GROUP BY field_id, value
) WHERE value_rank <= 5
