-- Lower-case names of each entity's best months, in stored order.
SELECT DISTINCT agent_name, lower(regexp_replace(entity, '^\s+|\s+$', '', 'g')) AS entity,
       list_transform(best_months, lambda m: lower(strftime(make_date(2000, m, 1), '%B'))) AS key_facts
FROM entity_profiles
