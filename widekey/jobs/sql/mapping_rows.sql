-- The crosswalk with the new id as text.
SELECT legacy_id, CAST(new_id AS VARCHAR) AS new_id, username FROM legacy_users
