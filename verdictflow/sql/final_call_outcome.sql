-- How each example's call sequence ended.
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, example_id, attempt ORDER BY call_id) AS rn
    FROM agent_calls) WHERE rn = 1
), g AS (
  SELECT run_id, example_id, max(attempt) AS attempts, bool_or(status_code = 200) AS ok,
         arg_max_null(status_code, attempt) AS final_status, arg_max_null(body, attempt) AS last_body,
         min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
  FROM d GROUP BY ALL
)
SELECT run_id, example_id, attempts::INTEGER AS attempts, (attempts - 1)::INTEGER AS retries,
       CASE WHEN coalesce(ok, false) THEN 'success'
            WHEN attempts = 7 AND coalesce(final_status IN (429, 502, 503, 504)
                 OR (final_status = 400 AND (contains(last_body, 'REQUEST_LIMIT_EXCEEDED')
                                             OR contains(last_body, 'Error code: 429'))), false)
            THEN 'exhausted' ELSE 'failed' END AS outcome,
       final_status::INTEGER AS final_status, first_sent_at, last_sent_at
FROM g
