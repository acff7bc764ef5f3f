-- Rows that landed after a later-ordered row of the same account.
WITH d AS (SELECT DISTINCT legacy_id, field_id, value, seq, loaded_at FROM profile_fields)
SELECT legacy_id, field_id, seq, loaded_at FROM (
    SELECT legacy_id, field_id, seq, loaded_at,
           min(loaded_at) OVER (PARTITION BY legacy_id ORDER BY seq DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earliest_after
    FROM d
) WHERE earliest_after < loaded_at
