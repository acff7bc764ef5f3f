-- Attribute rows of legacy account 1000.
SELECT legacy_id, field_id, value, seq, loaded_at FROM profile_fields WHERE legacy_id = 1000
