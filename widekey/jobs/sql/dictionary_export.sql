-- One wide row per legacy account with a column per dictionary name.
WITH latest AS (
    SELECT legacy_id, attr_name, value FROM (
        SELECT a.legacy_id, c.attr_name, a.value,
               row_number() OVER (PARTITION BY a.legacy_id, c.attr_name ORDER BY a.seq DESC) AS rn
        FROM profile_fields a
        JOIN field_catalog c ON c.field_id = a.field_id
    ) WHERE rn = 1
)
SELECT legacy_id,
       max(value) FILTER (WHERE attr_name = 'title') AS title,
       max(value) FILTER (WHERE attr_name = 'department') AS department,
       max(value) FILTER (WHERE attr_name = 'address') AS address,
       max(value) FILTER (WHERE attr_name = 'phonenumber') AS phonenumber,
       max(value) FILTER (WHERE attr_name = 'homephonenumber') AS homephonenumber,
       max(value) FILTER (WHERE attr_name = 'mobile') AS mobile,
       max(value) FILTER (WHERE attr_name = 'hiredate') AS hiredate,
       max(value) FILTER (WHERE attr_name = 'biography') AS biography,
       max(value) FILTER (WHERE attr_name = 'expertise') AS expertise,
       max(value) FILTER (WHERE attr_name = 'alternateemail') AS alternateemail,
       max(value) FILTER (WHERE attr_name = 'homeaddress') AS homeaddress,
       max(value) FILTER (WHERE attr_name = 'location') AS location,
       max(value) FILTER (WHERE attr_name = 'gender') AS gender,
       max(value) FILTER (WHERE attr_name = 'birthdate') AS birthdate,
       max(value) FILTER (WHERE attr_name = 'country') AS country,
       max(value) FILTER (WHERE attr_name = 'hobbies_interest') AS hobbies_interest,
       max(value) FILTER (WHERE attr_name = 'relationshipstatus') AS relationshipstatus,
       max(value) FILTER (WHERE attr_name = 'company') AS company,
       max(value) FILTER (WHERE attr_name = 'counter') AS counter,
       max(value) FILTER (WHERE attr_name = 'jobtitle') AS jobtitle,
       max(value) FILTER (WHERE attr_name = 'education') AS education
FROM latest
GROUP BY legacy_id
