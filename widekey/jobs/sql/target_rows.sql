-- The stored profiles.
SELECT userid, username, department, hiredate, expertise, company, jobtitle, address, creationdate, lastupdated FROM work_profiles
