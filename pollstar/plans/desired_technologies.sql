-- Three most-wanted technologies among rows that list Python as worked with.
WITH cohort AS (
  SELECT f.language_want_to_work_with
  FROM response_facts f
  WHERE list_contains(list_transform(string_split(f.language_worked_with, ';'), lambda x: trim(x, ' ')), 'Python')),
m AS (
  SELECT trim(item, ' ') AS technology
  FROM cohort, unnest(string_split(language_want_to_work_with, ';')) AS t(item)
  WHERE language_want_to_work_with IS NOT NULL),
n AS (
  SELECT technology, CAST(count(*) AS BIGINT) AS desired_count FROM m
  WHERE technology <> '' GROUP BY technology),
k AS (
  SELECT *, CAST(row_number() OVER (ORDER BY desired_count DESC, technology) AS BIGINT) AS technology_rank
  FROM n)
SELECT technology, desired_count, technology_rank FROM k WHERE technology_rank <= 3
ORDER BY technology_rank
