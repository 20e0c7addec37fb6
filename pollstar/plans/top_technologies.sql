-- Five most-mentioned worked-with technologies per country.
WITH m AS (
  SELECT c.country, trim(item, ' ') AS technology
  FROM response_facts f JOIN country_dim c ON f.country_id = c.country_id,
       unnest(string_split(f.language_worked_with, ';')) AS t(item)
  WHERE f.language_worked_with IS NOT NULL),
n AS (
  SELECT country, technology, CAST(count(*) AS BIGINT) AS usage_count
  FROM m WHERE technology <> '' GROUP BY country, technology),
k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY usage_count DESC, technology)
                 AS BIGINT) AS technology_rank
  FROM n)
SELECT country, technology, usage_count, technology_rank
FROM k WHERE technology_rank <= 5
ORDER BY country, technology_rank
