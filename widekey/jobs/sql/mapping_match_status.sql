-- Crosswalk rows with their profile count and match status.
WITH counts AS (SELECT userid, count(*) AS n FROM work_profiles GROUP BY userid)
SELECT m.legacy_id, m.new_id, m.username,
       CASE WHEN m.new_id IS NULL THEN 'null_new_id' WHEN coalesce(c.n, 0) > 0 THEN 'matched' ELSE 'no_profile' END AS status,
       coalesce(c.n, 0) AS profile_count
FROM legacy_users m
LEFT JOIN counts c ON c.userid = m.new_id
