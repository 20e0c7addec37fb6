-- Per country: rows, rows with salary, min, median (least value with half the rows at or below), mean, max.
WITH r AS (
  SELECT c.country, f.converted_comp_yearly AS s
  FROM response_facts f JOIN country_dim c ON f.country_id = c.country_id),
v AS (
  SELECT country, s, count(*) OVER (PARTITION BY country ORDER BY s) AS at_or_below,
         count(*) OVER (PARTITION BY country) AS n
  FROM r WHERE s IS NOT NULL),
med AS (SELECT country, min(s) AS median_salary FROM v WHERE 2 * at_or_below >= n GROUP BY country),
agg AS (
  SELECT country, count(*) AS respondents, count(s) AS with_salary, min(s) AS min_salary, max(s) AS max_salary,
         sum(CAST(s * 100 AS HUGEINT)) AS t
  FROM r GROUP BY country)
SELECT a.country, CAST(respondents AS BIGINT) AS respondents, CAST(with_salary AS BIGINT) AS with_salary,
       min_salary, median_salary,
       CASE WHEN with_salary > 0 THEN CAST(CAST(sign(t) * ((2 * abs(t) + with_salary) // (2 * with_salary))
            AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2)) END AS mean_salary,
       max_salary
FROM agg a LEFT JOIN med m ON a.country = m.country
