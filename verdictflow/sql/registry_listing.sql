-- All registered agents by name: registry rows from each agent's highest version, stamped 2026-09-01T00:00:00Z.
SELECT agent_name,
       arg_max_null(endpoint_name, version) AS endpoint_name,
       nullif(arg_max_null(endpoint_url, version), '') AS endpoint_url,
       arg_max_null(tools, version) AS tools,
       arg_max_null(supported_locations, version) AS supported_locations,
       coalesce(arg_max_null(owner, version), 'unknown') AS owner,
       TIMESTAMPTZ '2026-09-01 00:00:00+00' AS registered_at,
       TIMESTAMPTZ '2026-09-01 00:00:00+00' AS updated_at
FROM agent_versions GROUP BY agent_name
ORDER BY agent_name
