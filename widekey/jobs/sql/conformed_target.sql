-- The stored profiles in the record's column order.
SELECT department, hiredate, userid, username, expertise, company, jobtitle, address, creationdate, lastupdated FROM work_profiles
