-- Salary rank, highest first, among rows with equal years of experience.
SELECT f.response_id, c.country, f.years_of_experience, f.converted_comp_yearly AS salary,
       CAST(rank() OVER (PARTITION BY f.years_of_experience ORDER BY f.converted_comp_yearly DESC)
            AS BIGINT) AS compensation_rank
FROM response_facts f JOIN country_dim c ON f.country_id = c.country_id
WHERE f.converted_comp_yearly IS NOT NULL AND f.years_of_experience IS NOT NULL
ORDER BY years_of_experience, compensation_rank, response_id
