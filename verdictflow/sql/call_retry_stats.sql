-- Daily reliability per agent: attempts, retries, rate limits, exhausted and failed examples.
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, example_id, attempt ORDER BY call_id) AS rn
    FROM agent_calls) WHERE rn = 1
), j AS (
  SELECT d.*, r.agent_name, CAST(timezone('UTC', d.sent_at) AS DATE) AS day,
         coalesce(status_code IN (429, 502, 503, 504) OR (status_code = 400 AND (contains(body, 'REQUEST_LIMIT_EXCEEDED')
                  OR contains(body, 'Error code: 429'))), false) AS retryable,
         coalesce(status_code = 429 OR (status_code = 400 AND (contains(body, 'REQUEST_LIMIT_EXCEEDED')
                  OR contains(body, 'Error code: 429'))), false) AS rate_limited
  FROM d JOIN eval_run_log r USING (run_id)
), daily AS (
  SELECT agent_name, day, count(*) AS attempts, count(DISTINCT (run_id, example_id)) AS examples,
         count(*) FILTER (WHERE retryable) AS retryable_attempts, count(*) FILTER (WHERE rate_limited) AS rate_limited
  FROM j GROUP BY ALL
), ex AS (
  SELECT agent_name, run_id, example_id, max(attempt) AS attempts, bool_or(status_code = 200) AS ok,
         arg_max_null(retryable, attempt) AS last_retryable, CAST(timezone('UTC', min(sent_at)) AS DATE) AS day
  FROM j GROUP BY ALL
), ends AS (
  SELECT agent_name, day,
         count(*) FILTER (WHERE NOT coalesce(ok, false) AND attempts = 7 AND last_retryable) AS exhausted,
         count(*) FILTER (WHERE NOT coalesce(ok, false) AND NOT (attempts = 7 AND last_retryable)) AS failed
  FROM ex GROUP BY ALL
)
SELECT d.agent_name, d.day, d.attempts, d.examples, d.retryable_attempts, d.rate_limited,
       coalesce(e.exhausted, 0) AS exhausted, coalesce(e.failed, 0) AS failed,
       d.retryable_attempts / d.attempts AS retry_rate
FROM daily d LEFT JOIN ends e USING (agent_name, day)
