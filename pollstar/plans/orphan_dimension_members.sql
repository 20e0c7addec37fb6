-- Dimension members that no fact row refers to.
SELECT 'country' AS dimension, country_id AS id, country AS label FROM country_dim
WHERE country_id NOT IN (SELECT country_id FROM response_facts WHERE country_id IS NOT NULL)
UNION ALL
SELECT 'employment', employment_id, employment_type FROM employment_dim
WHERE employment_id NOT IN (SELECT employment_id FROM response_facts WHERE employment_id IS NOT NULL)
UNION ALL
SELECT 'developer_type', dev_type_id, developer_type FROM dev_type_dim
WHERE dev_type_id NOT IN (SELECT dev_type_id FROM response_facts WHERE dev_type_id IS NOT NULL)
