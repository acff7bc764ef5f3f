-- Every crosswalk row paired with every profile of its new id.
WITH pairs AS (
    SELECT m.legacy_id, m.new_id, p.userid, p.username, p.creationdate, p.lastupdated
    FROM legacy_users m
    JOIN work_profiles p ON p.userid = m.new_id
)
SELECT legacy_id, new_id, userid, username FROM pairs
