-- Rows of each star table and fact rows with a salary.
SELECT 'country_dim' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(NULL AS BIGINT) AS with_salary FROM country_dim
UNION ALL SELECT 'employment_dim', count(*), NULL FROM employment_dim
UNION ALL SELECT 'dev_type_dim', count(*), NULL FROM dev_type_dim
UNION ALL SELECT 'response_facts', count(*), count(converted_comp_yearly) FROM response_facts
