WITH train AS (SELECT DISTINCT ON (conn_id) * FROM conn_log), test AS (SELECT DISTINCT ON (conn_id) * FROM holdout_log),
known AS (SELECT feature, value, count(*) / (SELECT count(*) FROM train) AS share FROM (
  SELECT 'protocol_type' AS feature, protocol_type AS value FROM train
  UNION ALL SELECT 'service' AS feature, service AS value FROM train
  UNION ALL SELECT 'flag' AS feature, flag AS value FROM train
  UNION ALL SELECT 'same_srv_rate' AS feature, CASE WHEN same_srv_rate IS NULL THEN NULL WHEN same_srv_rate::VARCHAR ILIKE '%nan%' THEN 'HIGH' WHEN same_srv_rate < 0.33 THEN 'LOW' WHEN same_srv_rate < 0.66 THEN 'MEDIUM' ELSE 'HIGH' END AS value FROM train) GROUP BY ALL),
daily AS (SELECT day, feature, value, count(*) AS n FROM (
  SELECT ts::DATE AS day, 'protocol_type' AS feature, protocol_type AS value FROM test
  UNION ALL SELECT ts::DATE AS day, 'service' AS feature, service AS value FROM test
  UNION ALL SELECT ts::DATE AS day, 'flag' AS feature, flag AS value FROM test
  UNION ALL SELECT ts::DATE AS day, 'same_srv_rate' AS feature, CASE WHEN same_srv_rate IS NULL THEN NULL WHEN same_srv_rate::VARCHAR ILIKE '%nan%' THEN 'HIGH' WHEN same_srv_rate < 0.33 THEN 'LOW' WHEN same_srv_rate < 0.66 THEN 'MEDIUM' ELSE 'HIGH' END AS value FROM test) GROUP BY ALL),
days AS (SELECT day, feature, sum(n) AS records FROM daily GROUP BY ALL),
shares AS (  -- every value of either side, for every day
  SELECT days.day, days.feature, days.records, v.value, coalesce(daily.n, 0) AS n, known.share
  FROM days JOIN (SELECT feature, value FROM known UNION SELECT feature, value FROM daily) v USING (feature)
  LEFT JOIN daily ON daily.day = days.day AND daily.feature = days.feature AND daily.value = v.value
  LEFT JOIN known ON known.feature = days.feature AND known.value = v.value
)
SELECT day, feature, any_value(records)::BIGINT AS records, sum(abs(n / records - coalesce(share, 0))) / 2 AS distance,
       coalesce(sum(n) FILTER (share IS NULL), 0)::BIGINT AS new_records
FROM shares GROUP BY day, feature
