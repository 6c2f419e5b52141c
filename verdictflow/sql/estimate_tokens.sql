-- Character-rule prompt token estimate of every case's messages.
WITH t AS (
  SELECT case_id,
         array_to_string(list_transform(inputs.messages, lambda m: coalesce(m.content, '')), chr(10)) AS text
  FROM cases
)
SELECT case_id, length(text)::BIGINT AS n_chars,
       CASE WHEN length(text) = 0 THEN 0 ELSE greatest(1, length(text) // 4) END::BIGINT AS est_tokens
FROM t
