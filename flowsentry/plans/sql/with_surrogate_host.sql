SELECT conn_id, row_number() OVER (ORDER BY conn_id) - 1 AS row_id, 'host_sim_' || CAST((row_number() OVER (ORDER BY conn_id) - 1) % 12000 AS VARCHAR) AS host FROM conn_log
