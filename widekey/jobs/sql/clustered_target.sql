-- The stored profiles with each username's descending rank within its userid.
SELECT userid, username, department, hiredate, expertise, company, jobtitle, address, creationdate, lastupdated,
       CAST(row_number() OVER (PARTITION BY userid ORDER BY username DESC) AS INTEGER) AS username_rank
FROM work_profiles
