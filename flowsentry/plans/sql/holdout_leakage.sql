WITH train AS (SELECT DISTINCT ON (conn_id) *, regexp_replace(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.$', '') AS name FROM conn_log),
test AS (SELECT DISTINCT ON (conn_id) *, regexp_replace(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.$', '') AS name FROM holdout_log)
SELECT test.conn_id, count(train.conn_id) AS train_matches
FROM test LEFT JOIN train ON test.duration IS NOT DISTINCT FROM train.duration AND test.protocol_type IS NOT DISTINCT FROM train.protocol_type
  AND test.service IS NOT DISTINCT FROM train.service AND test.flag IS NOT DISTINCT FROM train.flag AND test.src_bytes IS NOT DISTINCT FROM train.src_bytes
  AND test.dst_bytes IS NOT DISTINCT FROM train.dst_bytes AND test.name IS NOT DISTINCT FROM train.name
GROUP BY test.conn_id
