SELECT conn_id, 'protocol_type' AS feature, protocol_type AS value FROM conn_log
UNION ALL SELECT conn_id, 'service', service FROM conn_log
UNION ALL SELECT conn_id, 'flag', flag FROM conn_log
UNION ALL SELECT conn_id, 'same_srv_rate', CASE WHEN same_srv_rate IS NULL THEN NULL WHEN same_srv_rate::VARCHAR ILIKE '%nan%' THEN 'HIGH' WHEN same_srv_rate < 0.33 THEN 'LOW' WHEN same_srv_rate < 0.66 THEN 'MEDIUM' ELSE 'HIGH' END FROM conn_log
