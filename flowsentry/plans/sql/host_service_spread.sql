WITH records AS (SELECT DISTINCT conn_id, service, dst_ip FROM conn_log),
known AS (SELECT *, row_number() OVER (PARTITION BY service ORDER BY conn_id) AS place FROM records WHERE dst_ip IS NOT NULL),
frames AS (
  SELECT a.conn_id, count(*) AS srv_frame, count_if(b.dst_ip <> a.dst_ip) / count(*) AS rate
  FROM known a JOIN known b ON b.service = a.service AND b.place BETWEEN a.place - 99 AND a.place GROUP BY a.conn_id
)
SELECT conn_id, srv_frame, rate AS dst_host_srv_diff_host_rate FROM records LEFT JOIN frames USING (conn_id)
