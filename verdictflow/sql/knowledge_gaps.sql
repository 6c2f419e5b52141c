-- Supported entities missing period months or a static profile.
WITH cfg AS (
  SELECT agent_name, arg_max_null(supported_locations, version) AS supported FROM agent_versions GROUP BY 1
), sup AS (
  SELECT DISTINCT agent_name, unnest(supported) AS entity FROM cfg
), months AS (
  SELECT agent_name, lower(regexp_replace(entity, '^\s+|\s+$', '', 'g')) AS entity,
         list_sort(list_distinct(list(month))) AS months
  FROM entity_months WHERE month BETWEEN 1 AND 12 GROUP BY ALL
), prof AS (
  SELECT DISTINCT agent_name, lower(regexp_replace(entity, '^\s+|\s+$', '', 'g')) AS entity FROM entity_profiles
)
SELECT s.agent_name, s.entity, coalesce(len(m.months), 0)::INTEGER AS months_present,
       list_filter(range(1, 13), lambda x: NOT list_contains(coalesce(m.months, []), x))::INTEGER[] AS missing_months,
       p.entity IS NOT NULL AS has_profile
FROM sup s
LEFT JOIN months m USING (agent_name, entity)
LEFT JOIN prof p USING (agent_name, entity)
WHERE coalesce(len(m.months), 0) < 12 OR p.entity IS NULL
