-- Daily call counts per agent after dropping rows more than 48 hours older than an earlier arrival.
WITH arrived AS (
  SELECT *, max(sent_at) OVER (ORDER BY logged_at, call_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              AS seen
  FROM agent_calls
), kept AS (
  SELECT a.*, r.agent_name FROM arrived a JOIN eval_run_log r USING (run_id)
  WHERE a.seen IS NULL OR a.sent_at >= a.seen - INTERVAL 48 HOUR
)
SELECT agent_name, CAST(timezone('UTC', sent_at) AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE status_code = 200) AS successes,
       count(*) FILTER (WHERE status_code = 200) / count(*) AS success_rate
FROM kept GROUP BY ALL
