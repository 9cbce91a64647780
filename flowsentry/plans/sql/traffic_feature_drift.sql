WITH d AS (SELECT * FROM conn_log QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY ts) = 1),
c AS (
  SELECT *, row_number() OVER (ORDER BY conn_id) - 1 AS arrival,
         coalesce(flag IN ('S0', 'S1', 'S2', 'S3'), false) AS syn, coalesce(flag IN ('REJ'), false) AS rej
  FROM d
),
h2 AS (
  SELECT a.conn_id, count(*) AS n, count_if(b.syn) AS syn, count_if(b.rej) AS rej, count_if(b.service = a.service) AS same_srv
  FROM c a JOIN c b ON b.dst_ip = a.dst_ip AND b.ts BETWEEN a.ts - INTERVAL 2 SECOND AND a.ts GROUP BY a.conn_id
),
s2 AS (
  SELECT a.conn_id, count(*) AS n, count_if(b.syn) AS syn, count_if(b.rej) AS rej
  FROM c a JOIN c b ON b.service = a.service AND b.ts BETWEEN a.ts - INTERVAL 2 SECOND AND a.ts GROUP BY a.conn_id
),
hw AS (
  SELECT a.conn_id, count(*) AS n, count_if(b.syn) AS syn, count_if(b.rej) AS rej, count_if(b.service = a.service) AS same_srv,
         count_if(b.service = a.service AND b.syn) AS srv_syn, count_if(b.service = a.service AND b.rej) AS srv_rej
  FROM c a JOIN c b ON b.dst_ip = a.dst_ip AND b.arrival BETWEEN a.arrival - 99 AND a.arrival GROUP BY a.conn_id
),
f AS (
  SELECT c.*,
         h2.n::DOUBLE AS new_count, s2.n::DOUBLE AS new_srv_count,
         h2.syn / h2.n AS new_serror_rate, s2.syn / s2.n AS new_srv_serror_rate,
         h2.rej / h2.n AS new_rerror_rate, s2.rej / s2.n AS new_srv_rerror_rate,
         h2.same_srv / h2.n AS new_same_srv_rate, 1.0e0 - h2.same_srv / h2.n AS new_diff_srv_rate,
         CASE WHEN c.dst_ip IS NULL THEN NULL ELSE 1.0e0 - h2.same_srv / s2.n END AS new_srv_diff_host_rate,
         hw.n::DOUBLE AS new_dst_host_count, hw.same_srv::DOUBLE AS new_dst_host_srv_count,
         hw.same_srv / hw.n AS new_dst_host_same_srv_rate, 1.0e0 - hw.same_srv / hw.n AS new_dst_host_diff_srv_rate,
         hw.syn / hw.n AS new_dst_host_serror_rate, hw.srv_syn / hw.same_srv AS new_dst_host_srv_serror_rate,
         hw.rej / hw.n AS new_dst_host_rerror_rate, hw.srv_rej / hw.same_srv AS new_dst_host_srv_rerror_rate
  FROM c LEFT JOIN h2 USING (conn_id) LEFT JOIN s2 USING (conn_id) LEFT JOIN hw USING (conn_id)
),
pairs AS (
  SELECT 'count' AS feature, "count"::DOUBLE AS rec, new_count AS new FROM f
  UNION ALL
  SELECT 'srv_count' AS feature, "srv_count"::DOUBLE AS rec, new_srv_count AS new FROM f
  UNION ALL
  SELECT 'serror_rate' AS feature, "serror_rate"::DOUBLE AS rec, new_serror_rate AS new FROM f
  UNION ALL
  SELECT 'srv_serror_rate' AS feature, "srv_serror_rate"::DOUBLE AS rec, new_srv_serror_rate AS new FROM f
  UNION ALL
  SELECT 'rerror_rate' AS feature, "rerror_rate"::DOUBLE AS rec, new_rerror_rate AS new FROM f
  UNION ALL
  SELECT 'srv_rerror_rate' AS feature, "srv_rerror_rate"::DOUBLE AS rec, new_srv_rerror_rate AS new FROM f
  UNION ALL
  SELECT 'same_srv_rate' AS feature, "same_srv_rate"::DOUBLE AS rec, new_same_srv_rate AS new FROM f
  UNION ALL
  SELECT 'diff_srv_rate' AS feature, "diff_srv_rate"::DOUBLE AS rec, new_diff_srv_rate AS new FROM f
  UNION ALL
  SELECT 'srv_diff_host_rate' AS feature, "srv_diff_host_rate"::DOUBLE AS rec, new_srv_diff_host_rate AS new FROM f
  UNION ALL
  SELECT 'dst_host_count' AS feature, "dst_host_count"::DOUBLE AS rec, new_dst_host_count AS new FROM f
  UNION ALL
  SELECT 'dst_host_srv_count' AS feature, "dst_host_srv_count"::DOUBLE AS rec, new_dst_host_srv_count AS new FROM f
  UNION ALL
  SELECT 'dst_host_same_srv_rate' AS feature, "dst_host_same_srv_rate"::DOUBLE AS rec, new_dst_host_same_srv_rate AS new FROM f
  UNION ALL
  SELECT 'dst_host_diff_srv_rate' AS feature, "dst_host_diff_srv_rate"::DOUBLE AS rec, new_dst_host_diff_srv_rate AS new FROM f
  UNION ALL
  SELECT 'dst_host_serror_rate' AS feature, "dst_host_serror_rate"::DOUBLE AS rec, new_dst_host_serror_rate AS new FROM f
  UNION ALL
  SELECT 'dst_host_srv_serror_rate' AS feature, "dst_host_srv_serror_rate"::DOUBLE AS rec, new_dst_host_srv_serror_rate AS new FROM f
  UNION ALL
  SELECT 'dst_host_rerror_rate' AS feature, "dst_host_rerror_rate"::DOUBLE AS rec, new_dst_host_rerror_rate AS new FROM f
  UNION ALL
  SELECT 'dst_host_srv_rerror_rate' AS feature, "dst_host_srv_rerror_rate"::DOUBLE AS rec, new_dst_host_srv_rerror_rate AS new FROM f
),
ok AS (SELECT feature, rec, new FROM pairs WHERE rec IS NOT NULL AND new IS NOT NULL AND NOT isnan(rec) AND NOT isnan(new))
SELECT p.feature, count(ok.rec) AS "rows", avg(ok.rec) AS recorded_mean, avg(ok.new) AS recomputed_mean,
       avg(abs(ok.rec - ok.new)) AS mean_abs_diff, max(abs(ok.rec - ok.new)) AS max_abs_diff
FROM (SELECT DISTINCT feature FROM pairs) p LEFT JOIN ok USING (feature)
GROUP BY p.feature
