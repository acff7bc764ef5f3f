-- Pairs numbered from 1 by legacy_id, username descending, userid.
WITH pairs AS (
    SELECT m.legacy_id, m.new_id, p.userid, p.username, p.creationdate, p.lastupdated
    FROM legacy_users m
    JOIN work_profiles p ON p.userid = m.new_id
)
SELECT row_number() OVER (ORDER BY legacy_id ASC, username DESC, userid ASC) AS pair_index,
       legacy_id, userid, username
FROM pairs
