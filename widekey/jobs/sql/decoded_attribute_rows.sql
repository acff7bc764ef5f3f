-- Every attribute row with its dictionary name.
SELECT a.legacy_id, a.seq, a.field_id, a.value, c.attr_name
FROM profile_fields a
LEFT JOIN field_catalog c ON c.field_id = a.field_id
