-- Salary against the exact peer mean of (country, years of experience), in whole cents.
WITH r AS (
  SELECT f.response_id, c.country, f.years_of_experience, f.converted_comp_yearly AS salary,
         CAST(f.converted_comp_yearly * 100 AS HUGEINT) AS cents
  FROM response_facts f JOIN country_dim c ON f.country_id = c.country_id
  WHERE f.converted_comp_yearly IS NOT NULL AND f.years_of_experience IS NOT NULL),
g AS (
  SELECT *, sum(cents) OVER (PARTITION BY country, years_of_experience) AS t,
         CAST(count(*) OVER (PARTITION BY country, years_of_experience) AS HUGEINT) AS n
  FROM r)
SELECT response_id, country, years_of_experience, salary, CAST(n AS BIGINT) AS peers,
       CAST(CAST(sign(t) * ((2 * abs(t) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2))
         AS average_peer_salary,
       CAST(CAST(sign(n * cents - t) * ((2 * abs(n * cents - t) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(16,2)) AS difference_from_peer_average
FROM g
