-- Share of each remote-work answer among a country's answers.
WITH r AS (
  SELECT c.country, f.remote_work, CAST(count(*) AS BIGINT) AS responses
  FROM response_facts f JOIN country_dim c ON f.country_id = c.country_id
  WHERE f.remote_work IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, sum(responses) OVER (PARTITION BY country) AS total FROM r)
SELECT country, remote_work, responses,
       CAST(CAST((20000 * responses + total) // (2 * total) AS DECIMAL(7,0)) * 0.01 AS DECIMAL(5,2)) AS share
FROM t
