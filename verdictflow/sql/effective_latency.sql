-- Stored latency per answered example: trace duration unless missing or zero, else the final call's.
WITH answered AS (
  SELECT l.* FROM (WITH v AS (
  SELECT * FROM cases WHERE inputs IS NOT NULL AND expectations.expectation_spec IS NOT NULL
), latest AS (
  SELECT dataset_table, max(loaded_at) AS loaded_at FROM v GROUP BY 1
), keyed AS (
  SELECT v.*, coalesce(v.tags.example_id, 'row_' || v.ordinal::VARCHAR) AS example_id
  FROM v JOIN latest USING (dataset_table, loaded_at)
), cur AS (
  SELECT * FROM keyed
  QUALIFY row_number() OVER (PARTITION BY dataset_table, example_id ORDER BY ordinal, case_id) = 1
), ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY dataset_table ORDER BY ordinal) AS ord_rank FROM cur
), cfg AS (
  SELECT agent_name, arg_max_null(tools, version) AS tools, arg_max_null(supported_locations, version) AS supported
  FROM agent_versions GROUP BY 1
), pk AS (
  SELECT agent_name, lower(regexp_replace(entity, '^\s+|\s+$', '', 'g')) AS entity, month,
         min(conditions) AS conditions
  FROM entity_months GROUP BY ALL
), pent AS (
  SELECT DISTINCT agent_name, entity FROM pk
), sk AS (
  SELECT agent_name, lower(regexp_replace(entity, '^\s+|\s+$', '', 'g')) AS entity,
         min(best_months) AS best_months, min(description) AS description,
         min(avoid_months) AS avoid_months, min(avoid_reason) AS avoid_reason
  FROM entity_profiles GROUP BY ALL
), ex AS (
  SELECT r.run_id, r.agent_name AS run_agent, month(r.as_of) AS m, c.*,
         c.expectations.expectation_spec AS spec
  FROM eval_run_log r JOIN ranked c
    ON c.dataset_table = r.dataset_table AND (r.row_limit IS NULL OR c.ord_rank <= r.row_limit)
), locs AS (
  SELECT run_id, example_id, agent_name, m, spec,
         unnest(coalesce(spec.locations, [])) AS loc,
         unnest(range(1, len(coalesce(spec.locations, [])) + 1)) AS pos
  FROM ex
), lf AS (
  SELECT l.run_id, l.example_id, l.pos,
         CASE WHEN list_contains(coalesce(l.spec.expected_tools, []), c.tools[1]) AND pe.entity IS NOT NULL THEN
              CASE WHEN p.conditions IS NULL THEN NULL ELSE
                [lower('weather in ' || pe.entity || ' this month (' || strftime(make_date(2000, l.m, 1), '%B')
                       || '): ' || p.conditions), lower(p.conditions)] END
              ELSE []::VARCHAR[] END AS pf,
         CASE WHEN list_contains(coalesce(l.spec.expected_tools, []), c.tools[1]) AND pe.entity IS NOT NULL THEN
              CASE WHEN p.conditions IS NULL THEN NULL ELSE
                list_concat(
                  CASE WHEN strpos(lower(p.conditions), '(') > 0 AND
                            len(regexp_extract_all(substr(lower(p.conditions), strpos(lower(p.conditions), '(') + 1), '([0-9]+c)', 1)) > 0
                       THEN [regexp_extract_all(substr(lower(p.conditions), strpos(lower(p.conditions), '(') + 1), '([0-9]+c)', 1)[1]]
                       ELSE []::VARCHAR[] END,
                  list_filter(regexp_extract_all(split_part(lower(p.conditions), '(', 1), '([a-z]+)', 1),
                              lambda w: w NOT IN ('and', 'with', 'occasional', 'very', 'extremely'))) END
              ELSE []::VARCHAR[] END AS pkf,
         CASE WHEN list_contains(coalesce(l.spec.expected_tools, []), c.tools[2]) AND s.entity IS NOT NULL THEN
              [lower('best months to visit ' || s.entity || ': ' ||
                     array_to_string(list_transform(s.best_months, lambda x: strftime(make_date(2000, x, 1), '%B')), ', ')),
               lower('avoid: ' || coalesce(array_to_string(list_transform(s.avoid_months,
                     lambda x: strftime(make_date(2000, x, 1), '%B')), ', '), '') || '. ' || coalesce(s.avoid_reason, 'none')),
               lower(s.description)]
              ELSE []::VARCHAR[] END AS sf,
         CASE WHEN list_contains(coalesce(l.spec.expected_tools, []), c.tools[2]) AND s.entity IS NOT NULL THEN
              list_transform(s.best_months, lambda x: lower(strftime(make_date(2000, x, 1), '%B')))
              ELSE []::VARCHAR[] END AS skf
  FROM locs l
  LEFT JOIN cfg c ON c.agent_name = l.agent_name
  LEFT JOIN pent pe ON pe.agent_name = l.agent_name AND pe.entity = lower(regexp_replace(l.loc, '^\s+|\s+$', '', 'g'))
  LEFT JOIN pk p ON p.agent_name = l.agent_name AND p.entity = pe.entity AND p.month = l.m
  LEFT JOIN sk s ON s.agent_name = l.agent_name AND s.entity = lower(regexp_replace(l.loc, '^\s+|\s+$', '', 'g'))
), agg AS (
  SELECT run_id, example_id,
         bool_or(pf IS NULL) AS poisoned,
         flatten(list(list_concat(coalesce(pf, []), sf) ORDER BY pos)) AS facts,
         flatten(list(list_concat(coalesce(pkf, []), skf) ORDER BY pos)) AS key_facts
  FROM lf GROUP BY ALL
)
SELECT e.run_id, e.run_agent AS agent_name, e.example_id, e.ordinal,
       coalesce(e.tags.category, e.spec.category) AS category,
       coalesce(e.spec.tool_match_mode, 'all') AS tool_match_mode,
       coalesce(e.spec.expected_behavior, 'answer') AS expected_behavior,
       coalesce(e.spec.locations, []) AS locations,
       coalesce(e.spec.expected_tools, []) AS expected_tools,
       CASE WHEN coalesce(e.spec.expected_behavior, 'answer') = 'answer' THEN
            CASE WHEN a.poisoned THEN NULL ELSE coalesce(a.facts, []::VARCHAR[]) END
            ELSE []::VARCHAR[] END AS expected_facts,
       CASE WHEN coalesce(e.spec.expected_behavior, 'answer') = 'answer' THEN
            CASE WHEN a.poisoned THEN NULL ELSE coalesce(a.key_facts, []::VARCHAR[]) END
            ELSE []::VARCHAR[] END AS expected_key_facts,
       CASE WHEN coalesce(e.spec.expected_behavior, 'answer') = 'answer'
              THEN list_transform(coalesce(e.spec.locations, []), lambda x: lower(x))
            WHEN e.spec.expected_behavior = 'unsupported_location'
              THEN list_concat(list_transform(coalesce(e.spec.locations, []), lambda x: lower(x)),
                               coalesce(c.supported, []))
            ELSE []::VARCHAR[] END AS expected_keywords,
       e.inputs.messages[-1].content AS request,
       coalesce(list_filter(e.inputs.messages, lambda x: x.role = 'user')[-1].content, '') AS last_user_message
FROM ex e
LEFT JOIN agg a ON a.run_id = e.run_id AND a.example_id = e.example_id
LEFT JOIN cfg c ON c.agent_name = e.agent_name) l
  WHERE EXISTS (SELECT 1 FROM agent_calls c WHERE c.run_id = l.run_id AND c.example_id = l.example_id
                AND c.status_code = 200)
), final AS (
  SELECT run_id, example_id, arg_max_null(latency_ms, (attempt, -call_id)) AS latency_ms
  FROM agent_calls WHERE status_code = 200 GROUP BY ALL
), tr AS (
  SELECT run_id, example_id, arg_min_null(execution_duration, trace_id) AS duration FROM traces GROUP BY ALL
), x AS (
  SELECT a.run_id, a.example_id,
         CASE WHEN t.duration IS NOT NULL AND t.duration <> 0 THEN t.duration ELSE f.latency_ms END AS latency_ms,
         t.duration IS NOT NULL AND t.duration <> 0 AS from_trace
  FROM answered a LEFT JOIN tr t USING (run_id, example_id) LEFT JOIN final f USING (run_id, example_id)
)
SELECT run_id, example_id, latency_ms,
       CASE WHEN from_trace THEN 'trace' WHEN latency_ms IS NOT NULL THEN 'call' END AS source
FROM x
