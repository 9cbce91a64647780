SELECT conn_id, "count", diff_srv_rate FROM conn_log WHERE coalesce("count" > 50 AND diff_srv_rate > 0.5 AND diff_srv_rate::VARCHAR NOT ILIKE '%nan%', false)
