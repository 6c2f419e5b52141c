-- Judge outputs per model and scorer by label class.
SELECT judge_model, scorer_name, count(*) AS n,
       count(*) FILTER (WHERE lower(value) IN ('yes', 'true', 'correct', '1')) AS n_pass,
       count(*) FILTER (WHERE lower(value) IN ('no', 'false', 'incorrect', '0')) AS n_fail,
       count(*) FILTER (WHERE value IS NOT NULL AND lower(value) NOT IN
                        ('yes', 'true', 'correct', '1', 'no', 'false', 'incorrect', '0')) AS n_unlabeled,
       count(*) FILTER (WHERE value IS NULL) AS n_error
FROM judgments GROUP BY ALL
