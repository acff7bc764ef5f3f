-- Profiles that unmatched legacy accounts may belong to, by loosened new id or username.
WITH unmatched AS (
    SELECT DISTINCT legacy_id, nullif(lower(trim(new_id, E' \t\r\n')), '') AS new_key,
           nullif(lower(trim(username, E' \t\r\n')), '') AS name_key
    FROM legacy_users
    WHERE legacy_id NOT IN (SELECT legacy_id FROM legacy_users WHERE new_id IN (SELECT userid FROM work_profiles))
),
profiles AS (
    SELECT DISTINCT userid, username, lower(trim(userid, E' \t\r\n')) AS new_key,
           lower(trim(username, E' \t\r\n')) AS name_key,
           userid IN (SELECT new_id FROM legacy_users WHERE new_id IS NOT NULL) AS taken
    FROM work_profiles
),
hits AS (
    SELECT u.legacy_id, p.userid, p.username, p.taken, true AS by_id, false AS by_username
    FROM unmatched u JOIN profiles p ON p.new_key = u.new_key
    UNION ALL
    SELECT u.legacy_id, p.userid, p.username, p.taken, false, true
    FROM unmatched u JOIN profiles p ON p.name_key = u.name_key
),
proposals AS (
    SELECT legacy_id, userid, username, bool_or(by_id) AS by_id, bool_or(by_username) AS by_username, taken
    FROM hits GROUP BY ALL
)
SELECT p.*, c.candidates
FROM proposals p JOIN (SELECT legacy_id, count(DISTINCT userid) AS candidates FROM proposals GROUP BY ALL) c USING (legacy_id)
