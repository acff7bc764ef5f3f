-- A profile with its accounts' last writes for every usable new account that has none.
WITH usable AS (
    SELECT DISTINCT new_id AS userid, username FROM legacy_users
    WHERE username IS NOT NULL
      AND regexp_full_match(new_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
      AND new_id NOT IN (SELECT userid FROM work_profiles)
),
writes AS (
    SELECT m.new_id AS userid, c.target_col, a.value,
           row_number() OVER (PARTITION BY m.new_id, c.target_col ORDER BY a.legacy_id DESC, a.seq DESC) AS place
    FROM legacy_users m JOIN profile_fields a USING (legacy_id) JOIN field_catalog c USING (field_id)
    WHERE c.target_col IS NOT NULL
)
SELECT u.userid, u.username,
       max(w.value) FILTER (WHERE target_col = 'department') AS department,
       max(w.value) FILTER (WHERE target_col = 'hiredate') AS hiredate,
       max(w.value) FILTER (WHERE target_col = 'expertise') AS expertise,
       max(w.value) FILTER (WHERE target_col = 'company') AS company,
       max(w.value) FILTER (WHERE target_col = 'jobtitle') AS jobtitle,
       max(w.value) FILTER (WHERE target_col = 'address') AS address,
       NULL::VARCHAR AS creationdate, NULL::VARCHAR AS lastupdated
FROM usable u LEFT JOIN writes w ON w.userid = u.userid AND w.place = 1
GROUP BY u.userid, u.username
