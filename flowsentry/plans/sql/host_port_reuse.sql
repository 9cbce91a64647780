WITH records AS (
  SELECT DISTINCT 'train' AS capture, conn_id, service, dst_ip, src_port FROM conn_log LEFT JOIN conn_ports USING (conn_id)
  UNION ALL SELECT DISTINCT 'test', conn_id, service, dst_ip, src_port FROM holdout_log LEFT JOIN holdout_ports USING (conn_id)
),
known AS (SELECT *, row_number() OVER (PARTITION BY capture, dst_ip ORDER BY conn_id) AS place FROM records WHERE dst_ip IS NOT NULL),
groups AS (
  SELECT a.capture, a.conn_id, count_if(b.src_port = a.src_port) / count(*) AS rate
  FROM known a JOIN known b ON b.capture = a.capture AND b.dst_ip = a.dst_ip AND b.service = a.service AND b.place BETWEEN a.place - 99 AND a.place
  WHERE a.src_port IS NOT NULL GROUP BY a.capture, a.conn_id
)
SELECT capture, conn_id, rate AS dst_host_same_src_port_rate FROM records LEFT JOIN groups USING (capture, conn_id)
