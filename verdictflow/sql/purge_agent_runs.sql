-- Preview of a cascading purge of trip_helper_agent's dry runs.
WITH typed AS (
  SELECT run_id, agent_name,
         coalesce(list_filter(tags, lambda x: x.key = 'run_type')[-1].value,
                  CASE WHEN dry_run THEN 'dry_run' END, 'scheduled') AS run_type
  FROM eval_run_log
), sel AS (
  SELECT run_id, run_type FROM typed WHERE agent_name = 'trip_helper_agent' AND run_type = 'dry_run'
), tr AS (
  SELECT DISTINCT run_id, trace_id FROM traces WHERE run_id IN (SELECT run_id FROM sel)
)
SELECT s.run_id, s.run_type,
       (SELECT count(*) FROM agent_calls c WHERE c.run_id = s.run_id) AS calls,
       (SELECT count(*) FROM judgments j WHERE j.run_id = s.run_id) AS judgments,
       (SELECT count(*) FROM traces t WHERE t.run_id = s.run_id) AS traces,
       (SELECT count(*) FROM spans p JOIN tr ON p.trace_id = tr.trace_id WHERE tr.run_id = s.run_id) AS spans
FROM sel s
