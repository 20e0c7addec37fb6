-- Percent rank of each salary within its country, computed in whole hundredths.
WITH r AS (
  SELECT f.response_id, c.country, f.converted_comp_yearly AS salary
  FROM response_facts f JOIN country_dim c ON f.country_id = c.country_id
  WHERE f.converted_comp_yearly IS NOT NULL),
p AS (
  SELECT *, rank() OVER (PARTITION BY country ORDER BY salary) AS r,
         count(*) OVER (PARTITION BY country) AS n
  FROM r)
SELECT response_id, country, salary,
       CAST(CAST(CASE WHEN n = 1 THEN 0 ELSE (20000 * (r - 1) + (n - 1)) // (2 * (n - 1)) END
                 AS DECIMAL(7,0)) * 0.01 AS DECIMAL(5,2)) AS percentile
FROM p
ORDER BY country, percentile DESC, response_id
