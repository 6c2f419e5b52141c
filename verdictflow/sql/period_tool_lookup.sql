-- The period tool's reply replayed for every logged period-tool call.
WITH cfg AS (
  SELECT agent_name, arg_max_null(tools, version) AS tools, arg_max_null(supported_locations, version) AS supported
  FROM agent_versions GROUP BY 1
), ag AS (
  SELECT trace_id, min(agent_name) AS agent_name FROM traces GROUP BY 1
), calls AS (
  SELECT s.span_id, s.trace_id, s.name, s.start_time, a.agent_name, c.tools, c.supported,
         CASE WHEN json_valid(s.attributes) AND json_type(s.attributes, '$.inputs.location') = 'VARCHAR'
              THEN json_extract_string(s.attributes, '$.inputs.location') END AS location,
         month(timezone('UTC', s.start_time)) AS m
  FROM spans s LEFT JOIN ag a ON a.trace_id = s.trace_id LEFT JOIN cfg c ON c.agent_name = a.agent_name
  WHERE s.span_type = 'TOOL'
), pk AS (
  SELECT agent_name, lower(regexp_replace(entity, '^\s+|\s+$', '', 'g')) AS entity, month,
         min(conditions) AS conditions
  FROM entity_months GROUP BY ALL
), sk AS (
  SELECT agent_name, lower(regexp_replace(entity, '^\s+|\s+$', '', 'g')) AS entity,
         min(best_months) AS best_months, min(description) AS description,
         min(avoid_months) AS avoid_months, min(avoid_reason) AS avoid_reason
  FROM entity_profiles GROUP BY ALL
), x AS (
  SELECT c.*, p.conditions, s.entity AS s_entity, s.best_months, s.description, s.avoid_months, s.avoid_reason,
         'Supported cities: ' || array_to_string(list_transform(coalesce(c.supported, []), lambda e: CASE WHEN e IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(e, ''), lambda ch, i: CASE WHEN i = 1 OR upper(string_split(e, '')[i - 1]) = lower(string_split(e, '')[i - 1]) THEN upper(ch) ELSE lower(ch) END), '') END), ', ')
           || '.' AS supported_text
  FROM calls c
  LEFT JOIN pk p ON p.agent_name = c.agent_name AND p.entity = lower(regexp_replace(c.location, '^\s+|\s+$', '', 'g'))
       AND p.month = c.m
  LEFT JOIN sk s ON s.agent_name = c.agent_name AND s.entity = lower(regexp_replace(c.location, '^\s+|\s+$', '', 'g'))
), r AS (
  SELECT x.*,
         CASE WHEN conditions IS NOT NULL THEN
              'Weather in ' || CASE WHEN location IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(location, ''), lambda ch, i: CASE WHEN i = 1 OR upper(string_split(location, '')[i - 1]) = lower(string_split(location, '')[i - 1]) THEN upper(ch) ELSE lower(ch) END), '') END || ' this month (' || strftime(make_date(2000, m, 1), '%B') || '): '
              || conditions || '.'
              ELSE 'No weather data for ''' || location || '''. ' || supported_text END AS p_reply,
         CASE WHEN s_entity IS NOT NULL THEN
              'Best months to visit ' || CASE WHEN location IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(location, ''), lambda ch, i: CASE WHEN i = 1 OR upper(string_split(location, '')[i - 1]) = lower(string_split(location, '')[i - 1]) THEN upper(ch) ELSE lower(ch) END), '') END || ': ' ||
              array_to_string(list_transform(best_months, lambda b: strftime(make_date(2000, b, 1), '%B')), ', ') ||
              '. ' || description || ' Months to avoid: ' ||
              coalesce(array_to_string(list_transform(avoid_months, lambda b: strftime(make_date(2000, b, 1), '%B')), ', '), '')
              || '. ' || coalesce(avoid_reason, 'None')
              ELSE 'No vacation data for ''' || location || '''. ' || supported_text END AS s_reply
  FROM x
)
SELECT span_id, location, p_reply AS reply FROM r WHERE name = tools[1]
