SELECT conn_id, protocol_type, srv_count, same_srv_rate FROM conn_log WHERE coalesce(protocol_type = 'icmp' AND srv_count > 100 AND same_srv_rate > 0.9 AND same_srv_rate::VARCHAR NOT ILIKE '%nan%', false)
