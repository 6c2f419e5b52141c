-- Three lower-cased static facts per agent and entity key.
WITH k AS (
  SELECT DISTINCT agent_name, lower(regexp_replace(entity, '^\s+|\s+$', '', 'g')) AS entity, best_months,
         description, avoid_months, avoid_reason
  FROM entity_profiles
)
SELECT agent_name, entity,
       lower('best months to visit ' || entity || ': ' ||
             array_to_string(list_transform(best_months, lambda m: strftime(make_date(2000, m, 1), '%B')), ', '))
         AS best_fact,
       lower('avoid: ' || coalesce(array_to_string(list_transform(avoid_months,
             lambda m: strftime(make_date(2000, m, 1), '%B')), ', '), '') || '. ' || coalesce(avoid_reason, 'none'))
         AS avoid_fact,
       lower(description) AS description_fact
FROM k
