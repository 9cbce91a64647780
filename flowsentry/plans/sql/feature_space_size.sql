WITH d AS (SELECT count(DISTINCT protocol_type) AS a, count(DISTINCT service) AS b, count(DISTINCT flag) AS c FROM conn_log)
SELECT 'protocol_type' AS "column", a AS "distinct" FROM d UNION ALL SELECT 'service', b FROM d
UNION ALL SELECT 'flag', c FROM d UNION ALL SELECT '*', a * b * c FROM d
