-- One row per source row number.
SELECT DISTINCT legacy_id, field_id, value, seq, loaded_at FROM profile_fields
