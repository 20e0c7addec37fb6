-- Ten most-mentioned worked-with technologies overall, with the share of rows listing each.
WITH rows_ AS (
  SELECT row_number() OVER () AS rid, language_worked_with FROM response_facts
  WHERE language_worked_with IS NOT NULL),
m AS (
  SELECT rid, trim(item, ' ') AS technology
  FROM rows_, unnest(string_split(language_worked_with, ';')) AS t(item)),
n AS (
  SELECT technology, CAST(count(*) AS BIGINT) AS usage_count, CAST(count(DISTINCT rid) AS BIGINT) AS users
  FROM m WHERE technology <> '' GROUP BY technology),
k AS (
  SELECT *, CAST(row_number() OVER (ORDER BY usage_count DESC, technology) AS BIGINT) AS technology_rank
  FROM n),
total AS (SELECT CAST(count(*) AS HUGEINT) AS t FROM rows_)
SELECT technology, usage_count, users,
       CAST(CAST((20000 * users + t) // (2 * t) AS DECIMAL(7,0)) * 0.01 AS DECIMAL(5,2)) AS share,
       technology_rank
FROM k, total WHERE technology_rank <= 10
ORDER BY technology_rank
