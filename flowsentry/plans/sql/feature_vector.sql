SELECT conn_id, [CAST(land AS DOUBLE), CAST(logged_in AS DOUBLE), CAST(root_shell AS DOUBLE), CAST(is_guest_login AS DOUBLE), serror_rate::DOUBLE, srv_serror_rate::DOUBLE, rerror_rate::DOUBLE, srv_rerror_rate::DOUBLE, same_srv_rate::DOUBLE, diff_srv_rate::DOUBLE, srv_diff_host_rate::DOUBLE, dst_host_same_srv_rate::DOUBLE, dst_host_diff_srv_rate::DOUBLE, dst_host_same_src_port_rate::DOUBLE, dst_host_srv_diff_host_rate::DOUBLE, dst_host_serror_rate::DOUBLE, dst_host_srv_serror_rate::DOUBLE, dst_host_rerror_rate::DOUBLE, dst_host_srv_rerror_rate::DOUBLE, CASE WHEN protocol_type = 'tcp' THEN 1.0 ELSE 0.0 END::DOUBLE, CASE WHEN protocol_type = 'udp' THEN 1.0 ELSE 0.0 END::DOUBLE, CASE WHEN protocol_type = 'icmp' THEN 1.0 ELSE 0.0 END::DOUBLE] AS features FROM conn_log
