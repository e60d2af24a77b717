-- Links whose job and skill both exist, with the columns of both.
SELECT * FROM job_skills JOIN jobs USING (job_id) JOIN skills USING (skill_id)
