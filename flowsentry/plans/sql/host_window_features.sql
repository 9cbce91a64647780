WITH c AS (
  SELECT conn_id, dst_ip, service,
         row_number() OVER (ORDER BY conn_id) - 1 AS arrival,
         coalesce(flag IN ('S0', 'S1', 'S2', 'S3'), false) AS syn,
         coalesce(flag IN ('REJ'), false) AS rej
  FROM (SELECT DISTINCT conn_id, dst_ip, service, flag FROM conn_log)
),
h AS (
  SELECT a.conn_id, count(*) AS n, count_if(b.syn) AS syn, count_if(b.rej) AS rej,
         count_if(b.service = a.service) AS same_srv,
         count_if(b.service = a.service AND b.syn) AS srv_syn,
         count_if(b.service = a.service AND b.rej) AS srv_rej
  FROM c a JOIN c b ON b.dst_ip = a.dst_ip AND b.arrival BETWEEN a.arrival - 99 AND a.arrival
  GROUP BY a.conn_id
)
SELECT c.conn_id, c.arrival, c.dst_ip, c.service,
       h.n::INTEGER AS dst_host_count, h.same_srv::INTEGER AS dst_host_srv_count,
       h.same_srv / h.n AS dst_host_same_srv_rate, 1.0e0 - h.same_srv / h.n AS dst_host_diff_srv_rate,
       h.syn / h.n AS dst_host_serror_rate, h.srv_syn / h.same_srv AS dst_host_srv_serror_rate,
       h.rej / h.n AS dst_host_rerror_rate, h.srv_rej / h.same_srv AS dst_host_srv_rerror_rate
FROM c LEFT JOIN h USING (conn_id)
