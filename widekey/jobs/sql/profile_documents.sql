-- One document for each new account: its legacy ids, usernames and last dictionary attributes.
WITH links AS (SELECT DISTINCT new_id, legacy_id FROM legacy_users WHERE new_id IS NOT NULL),
latest AS (
    SELECT new_id, attr_name, value FROM (
        SELECT l.new_id, c.attr_name, a.value,
               row_number() OVER (PARTITION BY l.new_id, c.attr_name ORDER BY a.legacy_id DESC, a.seq DESC) AS place
        FROM links l JOIN profile_fields a USING (legacy_id) JOIN field_catalog c USING (field_id)
    ) WHERE place = 1
),
maps AS (
    SELECT new_id, map_from_entries(list(struct_pack(k := attr_name, v := value) ORDER BY attr_name)) AS attributes
    FROM latest GROUP BY new_id
),
names AS (SELECT userid, list(DISTINCT username ORDER BY username DESC) AS usernames FROM work_profiles GROUP BY userid)
SELECT l.new_id AS userid, list(l.legacy_id ORDER BY l.legacy_id) AS legacy_ids,
       coalesce(any_value(n.usernames), []::VARCHAR[]) AS usernames,
       coalesce(any_value(m.attributes), MAP {}::MAP(VARCHAR, VARCHAR)) AS attributes
FROM links l LEFT JOIN names n ON n.userid = l.new_id LEFT JOIN maps m ON m.new_id = l.new_id
GROUP BY l.new_id
