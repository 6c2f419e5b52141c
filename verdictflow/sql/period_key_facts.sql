-- Temperature token and condition words per agent, entity key and month.
WITH k AS (
  SELECT agent_name, lower(regexp_replace(entity, '^\s+|\s+$', '', 'g')) AS entity, month,
         lower(min(conditions)) AS c
  FROM entity_months GROUP BY ALL
), parts AS (
  SELECT *, split_part(c, '(', 1) AS before,
         CASE WHEN strpos(c, '(') > 0 THEN substr(c, strpos(c, '(') + 1) END AS after
  FROM k
)
SELECT agent_name, entity, month,
       list_concat(
         CASE WHEN len(coalesce(regexp_extract_all(after, '([0-9]+c)', 1), [])) > 0
              THEN [regexp_extract_all(after, '([0-9]+c)', 1)[1]] ELSE []::VARCHAR[] END,
         list_filter(regexp_extract_all(before, '([a-z]+)', 1),
                     lambda w: w NOT IN ('and', 'with', 'occasional', 'very', 'extremely'))) AS key_facts
FROM parts
