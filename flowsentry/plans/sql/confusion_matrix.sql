WITH t AS (SELECT row_number() OVER () AS rid, conn_id, label, [CAST(land AS DOUBLE), CAST(logged_in AS DOUBLE), CAST(root_shell AS DOUBLE), CAST(is_guest_login AS DOUBLE), serror_rate::DOUBLE, srv_serror_rate::DOUBLE, rerror_rate::DOUBLE, srv_rerror_rate::DOUBLE, same_srv_rate::DOUBLE, diff_srv_rate::DOUBLE, srv_diff_host_rate::DOUBLE, dst_host_same_srv_rate::DOUBLE, dst_host_diff_srv_rate::DOUBLE, dst_host_same_src_port_rate::DOUBLE, dst_host_srv_diff_host_rate::DOUBLE, dst_host_serror_rate::DOUBLE, dst_host_srv_serror_rate::DOUBLE, dst_host_rerror_rate::DOUBLE, dst_host_srv_rerror_rate::DOUBLE, CASE WHEN protocol_type = 'tcp' THEN 1.0 ELSE 0.0 END::DOUBLE, CASE WHEN protocol_type = 'udp' THEN 1.0 ELSE 0.0 END::DOUBLE, CASE WHEN protocol_type = 'icmp' THEN 1.0 ELSE 0.0 END::DOUBLE] AS x FROM holdout_log),
l0 AS (SELECT unnest(weights) AS w, unnest(bias) AS b, unnest(generate_series(1, len(bias))) AS j FROM nn_layers WHERE layer = 0),
l1 AS (SELECT weights[1] AS w, bias[1] AS b FROM nn_layers WHERE layer = 1),
h AS (SELECT rid, j, greatest(list_dot_product(l0.w, t.x) + l0.b, 0.0) AS v FROM t CROSS JOIN l0),
z AS (SELECT h.rid, sum(h.v * l1.w[h.j]) + any_value(l1.b) AS z FROM h CROSS JOIN l1 GROUP BY h.rid),
p AS (SELECT t.rid, t.conn_id, t.label, 1.0 / (1.0 + exp(-z.z)) AS probability FROM t JOIN z USING (rid)), c AS (SELECT coalesce(probability > 0.5 AND probability::VARCHAR NOT ILIKE '%nan%', false) AS pred, (lower(regexp_replace(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.$', '')) <> 'normal') AS is_attack FROM p)
SELECT count_if(pred AND is_attack) AS tp, count_if(pred AND NOT is_attack) AS fp,
         count_if(NOT pred AND NOT is_attack) AS tn, count_if(NOT pred AND is_attack) AS fn FROM c
