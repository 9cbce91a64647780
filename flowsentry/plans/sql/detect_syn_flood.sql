SELECT conn_id, flag, "count", serror_rate FROM conn_log WHERE coalesce(flag = 'S0' AND "count" > 50 AND serror_rate > 0.5 AND serror_rate::VARCHAR NOT ILIKE '%nan%', false)
