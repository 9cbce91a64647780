SELECT conn_id, same_srv_rate AS rate, CASE WHEN same_srv_rate IS NULL THEN NULL WHEN same_srv_rate::VARCHAR ILIKE '%nan%' THEN 'HIGH' WHEN same_srv_rate < 0.33 THEN 'LOW' WHEN same_srv_rate < 0.66 THEN 'MEDIUM' ELSE 'HIGH' END AS bucket FROM conn_log
