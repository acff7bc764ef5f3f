-- Crosswalk rows after the first 1000 in (legacy_id, new_id, username) order, numbered.
SELECT position, legacy_id, new_id, username FROM (
    SELECT row_number() OVER (ORDER BY legacy_id, new_id ASC NULLS FIRST, username ASC NULLS FIRST) AS position,
           legacy_id, new_id, username
    FROM legacy_users
) WHERE position > 1000
