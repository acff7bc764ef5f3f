-- Target columns for which legacy accounts that share a new id supply different latest values.
WITH latest AS (
    SELECT a.legacy_id, c.target_col AS column_name, max_by(struct_pack(value := a.value), a.seq).value AS value
    FROM profile_fields a JOIN field_catalog c USING (field_id)
    WHERE c.target_col IS NOT NULL
    GROUP BY ALL
),
supplied AS (
    SELECT DISTINCT m.new_id AS userid, l.column_name, l.legacy_id, l.value
    FROM legacy_users m JOIN latest l USING (legacy_id)
    WHERE m.new_id IN (SELECT userid FROM work_profiles)
),
won AS (
    SELECT *, max(legacy_id) OVER (PARTITION BY userid, column_name) AS winning_legacy_id FROM supplied
)
SELECT l.userid, l.column_name, l.winning_legacy_id, w.value AS winning_value,
       list(struct_pack(legacy_id := l.legacy_id, value := l.value) ORDER BY l.legacy_id) AS lost
FROM won l
JOIN supplied w ON w.userid = l.userid AND w.column_name = l.column_name AND w.legacy_id = l.winning_legacy_id
WHERE l.value IS DISTINCT FROM w.value
GROUP BY ALL
