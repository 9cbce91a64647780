SELECT conn_id, 'R01_SYN_FLOOD_AND_R02_PORT_SCAN' AS rule_id, 'HIGH' AS severity FROM conn_log WHERE coalesce(flag = 'S0' AND "count" > 50 AND serror_rate > 0.5 AND serror_rate::VARCHAR NOT ILIKE '%nan%', false) AND coalesce("count" > 50 AND diff_srv_rate > 0.5 AND diff_srv_rate::VARCHAR NOT ILIKE '%nan%', false)
