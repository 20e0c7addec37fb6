-- Mentions per (country, technology) in the worked-with and wanted lists.
WITH r AS (
  SELECT c.country, f.language_worked_with AS u, f.language_want_to_work_with AS w
  FROM response_facts f JOIN country_dim c ON f.country_id = c.country_id),
m AS (
  SELECT country, trim(item, ' ') AS technology, 1 AS used, 0 AS wanted
  FROM r, unnest(string_split(u, ';')) AS t(item) WHERE u IS NOT NULL
  UNION ALL
  SELECT country, trim(item, ' ') AS technology, 0, 1
  FROM r, unnest(string_split(w, ';')) AS t(item) WHERE w IS NOT NULL)
SELECT country, technology, CAST(sum(used) AS BIGINT) AS used_count, CAST(sum(wanted) AS BIGINT) AS wanted_count
FROM m WHERE technology <> '' GROUP BY country, technology
