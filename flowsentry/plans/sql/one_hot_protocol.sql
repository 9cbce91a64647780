SELECT conn_id, CASE WHEN protocol_type = 'tcp' THEN 1.0 ELSE 0.0 END::DOUBLE AS is_tcp, CASE WHEN protocol_type = 'udp' THEN 1.0 ELSE 0.0 END::DOUBLE AS is_udp, CASE WHEN protocol_type = 'icmp' THEN 1.0 ELSE 0.0 END::DOUBLE AS is_icmp FROM conn_log
