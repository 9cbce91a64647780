SELECT conn_id, 'LARGE_UPLOAD' AS rule_id, 'MEDIUM' AS severity FROM conn_log WHERE coalesce(src_bytes > 100000 AND logged_in, false)
