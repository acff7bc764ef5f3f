-- Latest value of every field of every legacy account, with version counts.
WITH d AS (SELECT DISTINCT legacy_id, field_id, value, seq, loaded_at FROM profile_fields)
SELECT legacy_id, field_id, value, seq, loaded_at, versions, distinct_values FROM (
    SELECT legacy_id, field_id, value, seq, loaded_at,
           row_number() OVER (PARTITION BY legacy_id, field_id ORDER BY seq DESC) AS rn,
           count(*) OVER (PARTITION BY legacy_id, field_id) AS versions,
           count(DISTINCT value) OVER (PARTITION BY legacy_id, field_id) AS distinct_values
    FROM d
    WHERE field_id IS NOT NULL
) WHERE rn = 1
