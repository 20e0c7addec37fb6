-- Per technology: rows using it, rows wanting it, rows doing both, and the gap.
WITH r AS (
  SELECT row_number() OVER () AS rid, language_worked_with AS u, language_want_to_work_with AS w
  FROM response_facts),
m AS (
  SELECT DISTINCT rid, trim(item, ' ') AS technology, 'u' AS kind FROM r, unnest(string_split(u, ';')) AS t(item)
  WHERE u IS NOT NULL
  UNION
  SELECT DISTINCT rid, trim(item, ' ') AS technology, 'w' AS kind FROM r, unnest(string_split(w, ';')) AS t(item)
  WHERE w IS NOT NULL),
p AS (
  SELECT technology, rid, max(kind = 'u') AS uses, max(kind = 'w') AS wants
  FROM m WHERE technology <> '' GROUP BY technology, rid)
SELECT technology, CAST(count(*) FILTER (WHERE uses) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE wants) AS BIGINT) AS wanters,
       CAST(count(*) FILTER (WHERE wants) - count(*) FILTER (WHERE uses) AS BIGINT) AS gap,
       CAST(count(*) FILTER (WHERE uses AND wants) AS BIGINT) AS retention
FROM p GROUP BY technology
ORDER BY gap DESC, technology
