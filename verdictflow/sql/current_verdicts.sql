-- The newest judge verdict per run, example and scorer, with its number of versions.
SELECT run_id, example_id, scorer_name,
       arg_max_null(value, (created_at, judgment_id)) AS value,
       arg_max_null(error, (created_at, judgment_id)) AS error,
       arg_max_null(judge_model, (created_at, judgment_id)) AS judge_model,
       max(created_at) AS created_at,
       count(*) AS n_versions
FROM judgments GROUP BY ALL
