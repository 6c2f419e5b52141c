-- Preview of purging the traces of trip_helper_agent's dry runs.
WITH typed AS (
  SELECT run_id, agent_name,
         coalesce(list_filter(tags, lambda x: x.key = 'run_type')[-1].value,
                  CASE WHEN dry_run THEN 'dry_run' END, 'scheduled') AS run_type
  FROM eval_run_log
), sel AS (
  SELECT trace_id, min(run_id) AS run_id FROM traces
  WHERE run_id IN (SELECT run_id FROM typed WHERE agent_name = 'trip_helper_agent' AND run_type = 'dry_run')
  GROUP BY 1
)
SELECT s.trace_id, s.run_id, (SELECT count(*) FROM spans p WHERE p.trace_id = s.trace_id) AS n_spans
FROM sel s
