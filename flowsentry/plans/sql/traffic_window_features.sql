WITH c AS (
  SELECT DISTINCT conn_id, ts, dst_ip, service, flag,
         coalesce(flag IN ('S0', 'S1', 'S2', 'S3'), false) AS syn,
         coalesce(flag IN ('REJ'), false) AS rej
  FROM conn_log
),
h AS (
  SELECT a.conn_id, count(*) AS n, count_if(b.syn) AS syn, count_if(b.rej) AS rej,
         count_if(b.service = a.service) AS same_srv
  FROM c a JOIN c b ON b.dst_ip = a.dst_ip AND b.ts BETWEEN a.ts - INTERVAL 2 SECOND AND a.ts
  GROUP BY a.conn_id
),
s AS (
  SELECT a.conn_id, count(*) AS n, count_if(b.syn) AS syn, count_if(b.rej) AS rej
  FROM c a JOIN c b ON b.service = a.service AND b.ts BETWEEN a.ts - INTERVAL 2 SECOND AND a.ts
  GROUP BY a.conn_id
)
SELECT c.conn_id, c.ts, c.dst_ip, c.service,
       h.n::INTEGER AS "count", s.n::INTEGER AS srv_count,
       h.syn / h.n AS serror_rate, s.syn / s.n AS srv_serror_rate,
       h.rej / h.n AS rerror_rate, s.rej / s.n AS srv_rerror_rate,
       h.same_srv / h.n AS same_srv_rate, 1.0e0 - h.same_srv / h.n AS diff_srv_rate,
       CASE WHEN c.dst_ip IS NULL THEN NULL ELSE 1.0e0 - h.same_srv / s.n END AS srv_diff_host_rate
FROM c LEFT JOIN h USING (conn_id) LEFT JOIN s USING (conn_id)
