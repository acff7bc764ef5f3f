-- One wide row per legacy account with its latest routed values and the columns supplied.
WITH routed AS (
    SELECT a.legacy_id, a.field_id, a.value, a.seq, a.loaded_at, c.target_col
    FROM profile_fields a
    JOIN field_catalog c ON c.field_id = a.field_id
    WHERE c.target_col IS NOT NULL
),
last_ AS (
    SELECT legacy_id, target_col, value FROM (
        SELECT legacy_id, target_col, value,
               row_number() OVER (PARTITION BY legacy_id, target_col ORDER BY seq DESC) AS rn
        FROM routed
    ) WHERE rn = 1
)
SELECT legacy_id,
       max(value) FILTER (WHERE target_col = 'department') AS department,
       max(value) FILTER (WHERE target_col = 'hiredate') AS hiredate,
       max(value) FILTER (WHERE target_col = 'expertise') AS expertise,
       max(value) FILTER (WHERE target_col = 'company') AS company,
       max(value) FILTER (WHERE target_col = 'jobtitle') AS jobtitle,
       max(value) FILTER (WHERE target_col = 'address') AS address,
       list(target_col ORDER BY target_col) AS supplied
FROM last_
GROUP BY legacy_id
