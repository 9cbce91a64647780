SELECT flag AS value, count(*) / (SELECT count(*) FROM conn_log) AS share FROM conn_log GROUP BY 1
