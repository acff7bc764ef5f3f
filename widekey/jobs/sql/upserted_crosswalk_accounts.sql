-- The target after upserting one blank profile per crosswalk account.
WITH incoming AS (
    SELECT DISTINCT new_id AS userid, username
    FROM legacy_users
    WHERE new_id IS NOT NULL AND username IS NOT NULL
)
SELECT t.userid, t.username, t.department, t.hiredate, t.expertise, t.company, t.jobtitle, t.address,
       t.creationdate, t.lastupdated
FROM work_profiles t
WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.userid = t.userid AND i.username = t.username)
UNION ALL
SELECT userid, username, NULL, NULL, NULL, NULL, NULL, NULL, 'upserted', 'upserted' FROM incoming
