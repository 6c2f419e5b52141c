-- Two lower-cased period facts per agent, entity key and month.
WITH k AS (
  SELECT agent_name, lower(regexp_replace(entity, '^\s+|\s+$', '', 'g')) AS entity, month,
         min(conditions) AS conditions
  FROM entity_months GROUP BY ALL
)
SELECT agent_name, entity, month,
       lower('weather in ' || entity || ' this month (' || strftime(make_date(2000, month, 1), '%B') || '): '
             || conditions) AS sentence_fact,
       lower(conditions) AS text_fact
FROM k
