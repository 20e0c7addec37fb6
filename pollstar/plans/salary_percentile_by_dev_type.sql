-- Percent rank of each salary within its (country, developer type).
WITH r AS (
  SELECT f.response_id, c.country, d.developer_type AS dev_type, f.converted_comp_yearly AS salary
  FROM response_facts f
  JOIN country_dim c ON f.country_id = c.country_id
  JOIN dev_type_dim d ON f.dev_type_id = d.dev_type_id
  WHERE f.converted_comp_yearly IS NOT NULL),
p AS (
  SELECT *, rank() OVER (PARTITION BY country, dev_type ORDER BY salary) AS r,
         count(*) OVER (PARTITION BY country, dev_type) AS n
  FROM r)
SELECT response_id, country, dev_type, salary,
       CAST(CAST(CASE WHEN n = 1 THEN 0 ELSE (20000 * (r - 1) + (n - 1)) // (2 * (n - 1)) END
                 AS DECIMAL(7,0)) * 0.01 AS DECIMAL(5,2)) AS percentile
FROM p
ORDER BY country, dev_type, percentile DESC, response_id
