-- New ids that two or more distinct legacy ids map to.
WITH l AS (SELECT DISTINCT legacy_id, new_id FROM legacy_users WHERE new_id IS NOT NULL),
g AS (
    SELECT new_id, list(legacy_id ORDER BY legacy_id) AS legacy_ids, count(*) AS n_legacy_ids
    FROM l GROUP BY new_id HAVING count(*) >= 2
)
SELECT g.new_id, g.legacy_ids, g.n_legacy_ids,
       (SELECT count(*) FROM work_profiles p WHERE p.userid = g.new_id) AS profile_count
FROM g
