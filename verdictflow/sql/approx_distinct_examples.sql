-- Distinct (dataset, example) pairs and runs per agent in the call log.
SELECT r.agent_name, count(DISTINCT (r.dataset_table, c.example_id)) AS distinct_examples,
       count(DISTINCT c.run_id) AS distinct_runs
FROM agent_calls c JOIN eval_run_log r USING (run_id)
GROUP BY 1
