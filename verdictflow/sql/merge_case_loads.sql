-- Current case per dataset and inputs key after applying loads in order.
SELECT dataset_table,
       arg_max_null(case_id, (loaded_at, -case_id)) AS case_id,
       arg_max_null(ordinal, (loaded_at, -case_id)) AS ordinal,
       arg_max_null(tags.example_id, (loaded_at, -case_id)) AS example_id,
       max(loaded_at) AS loaded_at
FROM cases GROUP BY dataset_table, inputs
