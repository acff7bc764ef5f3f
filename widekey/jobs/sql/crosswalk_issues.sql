-- Problem rows of the crosswalk, one row per distinct row and issue.
WITH rows_ AS (
    SELECT legacy_id, new_id, username, count(*) AS copies
    FROM legacy_users GROUP BY legacy_id, new_id, username
),
conflicted AS (
    SELECT legacy_id FROM legacy_users WHERE new_id IS NOT NULL
    GROUP BY legacy_id HAVING count(DISTINCT new_id) >= 2
),
issues AS (
    SELECT legacy_id, new_id, username, copies, 'null_new_id' AS issue FROM rows_ WHERE new_id IS NULL
    UNION ALL
    SELECT legacy_id, new_id, username, copies, 'noncanonical_new_id' FROM rows_
    WHERE new_id IS NOT NULL
      AND NOT regexp_full_match(new_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
    UNION ALL
    SELECT legacy_id, new_id, username, copies, 'repeated_row' FROM rows_ WHERE copies > 1
    UNION ALL
    SELECT legacy_id, new_id, username, copies, 'conflicting_new_id' FROM rows_
    WHERE legacy_id IN (SELECT legacy_id FROM conflicted)
    UNION ALL
    SELECT legacy_id, new_id, username, copies, 'null_username' FROM rows_ WHERE username IS NULL
)
SELECT legacy_id, new_id, username, issue, copies FROM issues
