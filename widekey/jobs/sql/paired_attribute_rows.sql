-- Every pair with every attribute row of its legacy id.
WITH pairs AS (
    SELECT m.legacy_id, m.new_id, p.userid, p.username, p.creationdate, p.lastupdated
    FROM legacy_users m
    JOIN work_profiles p ON p.userid = m.new_id
)
SELECT p.legacy_id, p.userid, p.username, a.seq, a.field_id, a.value
FROM pairs p
JOIN profile_fields a ON a.legacy_id = p.legacy_id
