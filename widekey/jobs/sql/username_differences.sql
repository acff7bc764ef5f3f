-- Pairs whose crosswalk username is null or differs from the profile's.
SELECT DISTINCT m.legacy_id, p.userid, m.username AS mapping_username, p.username AS profile_username,
       CASE WHEN m.username IS NULL THEN NULL
            ELSE lower(regexp_replace(m.username, '^\s+|\s+$', '', 'g'))
               = lower(regexp_replace(p.username, '^\s+|\s+$', '', 'g')) END AS loose_equal
FROM legacy_users m
JOIN work_profiles p ON p.userid = m.new_id
WHERE m.username IS NULL OR m.username <> p.username
