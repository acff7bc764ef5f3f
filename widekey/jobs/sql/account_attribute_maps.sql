-- One name to latest value map per legacy account.
WITH latest AS (
    SELECT legacy_id, attr_name, value FROM (
        SELECT a.legacy_id, c.attr_name, a.value,
               row_number() OVER (PARTITION BY a.legacy_id, c.attr_name ORDER BY a.seq DESC) AS rn
        FROM profile_fields a
        JOIN field_catalog c ON c.field_id = a.field_id
    ) WHERE rn = 1
)
SELECT legacy_id, map_from_entries(list(struct_pack(k := attr_name, v := value) ORDER BY attr_name)) AS attributes
FROM latest
GROUP BY legacy_id
