-- Every value a field of a legacy account has held, with the span in which it was current.
WITH rows_ AS (
    SELECT DISTINCT legacy_id, field_id, value, seq, loaded_at FROM profile_fields WHERE field_id IS NOT NULL
),
marked AS (
    SELECT *, (lag(seq) OVER w IS NULL OR lag(value) OVER w IS DISTINCT FROM value)::INT AS starts
    FROM rows_ WINDOW w AS (PARTITION BY legacy_id, field_id ORDER BY seq)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY legacy_id, field_id ORDER BY seq) AS version FROM marked
),
versions AS (
    SELECT legacy_id, field_id, version, arg_min(value, seq) FILTER (WHERE value IS NOT NULL) AS value,
           min(seq) AS from_seq, min_by(loaded_at, seq) AS loaded_at, count(*) AS writes
    FROM numbered GROUP BY ALL
)
SELECT legacy_id, field_id, value, from_seq,
       lead(from_seq) OVER (PARTITION BY legacy_id, field_id ORDER BY from_seq) AS to_seq,
       loaded_at, writes
FROM versions
