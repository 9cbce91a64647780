SELECT conn_id, num_file_creations, hot FROM conn_log WHERE coalesce(num_file_creations > 0 AND hot > 0, false)
