SELECT DISTINCT * FROM conn_log
