SELECT duration, protocol_type, service, flag, src_bytes, dst_bytes, label, count(*) AS n, count(DISTINCT conn_id) AS distinct_ids
FROM conn_log GROUP BY duration, protocol_type, service, flag, src_bytes, dst_bytes, label
