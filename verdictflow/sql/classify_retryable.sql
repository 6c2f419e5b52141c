-- Whether each call attempt's failure should be retried.
SELECT call_id,
       coalesce(status_code IN (429, 502, 503, 504)
                OR (status_code = 400 AND (contains(body, 'REQUEST_LIMIT_EXCEEDED')
                                           OR contains(body, 'Error code: 429'))), false) AS retryable
FROM agent_calls
