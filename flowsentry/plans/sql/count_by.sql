SELECT service AS value, count(*) AS n FROM conn_log GROUP BY 1
