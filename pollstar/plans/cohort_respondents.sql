-- Rows whose worked-with list holds Python, with how many items match.
WITH r AS (
  SELECT response_id, language_want_to_work_with,
         len(list_filter(list_transform(string_split(language_worked_with, ';'), lambda x: trim(x, ' ')),
                         lambda x: x = 'Python')) AS mentions
  FROM response_facts WHERE language_worked_with IS NOT NULL)
SELECT response_id, CAST(mentions AS INTEGER) AS mentions, language_want_to_work_with FROM r WHERE mentions > 0
