-- Legacy ids mapped to two or more distinct new ids.
WITH l AS (SELECT DISTINCT legacy_id, new_id FROM legacy_users WHERE new_id IS NOT NULL)
SELECT legacy_id, list(new_id ORDER BY new_id) AS new_ids, count(*) AS n_new_ids,
       count(*) FILTER (WHERE new_id IN (SELECT userid FROM work_profiles)) AS matched_new_ids
FROM l
GROUP BY legacy_id
HAVING count(*) >= 2
