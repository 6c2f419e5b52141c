-- Endpoint-reported token usage of every successful call.
WITH ok AS (
  SELECT call_id, CASE WHEN coalesce(json_valid(body), false) THEN body END AS valid
  FROM agent_calls WHERE status_code = 200
), obj AS (
  SELECT call_id, CASE WHEN json_type(valid) = 'OBJECT' THEN valid::JSON END AS j FROM ok
), parts AS (
  SELECT call_id,
         CASE WHEN json_type(j, '$.usage') = 'OBJECT' THEN json_extract(j, '$.usage') END AS top,
         CASE WHEN json_type(j, '$.serving_output.usage') = 'OBJECT'
              THEN json_extract(j, '$.serving_output.usage') END AS env
  FROM obj
), u AS (
  SELECT call_id,
         CASE WHEN len(json_keys(top)) > 0 THEN top WHEN len(json_keys(env)) > 0 THEN env END AS usage
  FROM parts
)
SELECT call_id, usage IS NOT NULL AS reported,
       CASE WHEN json_exists(usage, '$.prompt_tokens') THEN try_cast(json_extract(usage, '$.prompt_tokens') AS BIGINT)
            ELSE try_cast(json_extract(usage, '$.input_tokens') AS BIGINT) END AS input_tokens,
       CASE WHEN json_exists(usage, '$.completion_tokens') THEN try_cast(json_extract(usage, '$.completion_tokens') AS BIGINT)
            ELSE try_cast(json_extract(usage, '$.output_tokens') AS BIGINT) END AS output_tokens,
       try_cast(json_extract(usage, '$.total_tokens') AS BIGINT) AS total_tokens
FROM u
