-- Per distinct years value: rows, exact mean and median salary.
WITH r AS (
  SELECT years_of_experience, converted_comp_yearly AS s FROM response_facts
  WHERE converted_comp_yearly IS NOT NULL AND years_of_experience IS NOT NULL),
v AS (
  SELECT *, count(*) OVER (PARTITION BY years_of_experience ORDER BY s) AS at_or_below,
         count(*) OVER (PARTITION BY years_of_experience) AS n FROM r),
med AS (SELECT years_of_experience, min(s) AS median_salary FROM v WHERE 2 * at_or_below >= n GROUP BY 1),
agg AS (SELECT years_of_experience, count(*) AS n, sum(CAST(s * 100 AS HUGEINT)) AS t FROM r GROUP BY 1)
SELECT a.years_of_experience, CAST(n AS BIGINT) AS respondents,
       CAST(CAST(sign(t) * ((2 * abs(t) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2)) AS mean_salary,
       median_salary
FROM agg a JOIN med m ON a.years_of_experience = m.years_of_experience
ORDER BY a.years_of_experience
