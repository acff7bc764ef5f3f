-- The attribute source, every row verbatim.
SELECT legacy_id, field_id, value, seq, loaded_at FROM profile_fields
