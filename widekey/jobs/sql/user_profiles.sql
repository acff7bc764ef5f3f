-- Profiles of one new account id.
SELECT userid, username, department, hiredate, expertise, company, jobtitle, address, creationdate, lastupdated FROM work_profiles WHERE userid = '3f9c0e2a-7b14-4d6e-9a01-5c2b8e7d4f10'
