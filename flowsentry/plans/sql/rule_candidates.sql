WITH missed AS (
  SELECT DISTINCT ON (conn_id) * FROM conn_log
  WHERE label IS NOT NULL AND NOT (coalesce(flag = 'S0' AND "count" > 50 AND serror_rate > 0.5 AND serror_rate::VARCHAR NOT ILIKE '%nan%', false)
       OR coalesce("count" > 50 AND diff_srv_rate > 0.5 AND diff_srv_rate::VARCHAR NOT ILIKE '%nan%', false)
       OR coalesce(num_failed_logins >= 3, false)
       OR coalesce(root_shell OR (num_root > 0 AND logged_in), false)
       OR coalesce(protocol_type = 'icmp' AND srv_count > 100 AND same_srv_rate > 0.9 AND same_srv_rate::VARCHAR NOT ILIKE '%nan%', false)
       OR coalesce(is_guest_login AND service IN ('ftp', 'telnet'), false)
       OR coalesce(num_file_creations > 0 AND hot > 0, false))
), rec AS (
  SELECT row_number() OVER () AS rid, lower(regexp_replace(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.$', '')) <> 'normal' AS attack,
         unnest(['protocol_type=' || protocol_type,
                'service=' || service,
                'flag=' || flag,
                'land=' || land::VARCHAR,
                'logged_in=' || logged_in::VARCHAR,
                'root_shell=' || root_shell::VARCHAR,
                'is_guest_login=' || is_guest_login::VARCHAR,
                'serror_rate=' || (CASE WHEN serror_rate IS NULL THEN NULL WHEN isnan(serror_rate) THEN 'HIGH' WHEN serror_rate < 0.33 THEN 'LOW' WHEN serror_rate < 0.66 THEN 'MEDIUM' ELSE 'HIGH' END),
                'srv_serror_rate=' || (CASE WHEN srv_serror_rate IS NULL THEN NULL WHEN isnan(srv_serror_rate) THEN 'HIGH' WHEN srv_serror_rate < 0.33 THEN 'LOW' WHEN srv_serror_rate < 0.66 THEN 'MEDIUM' ELSE 'HIGH' END),
                'rerror_rate=' || (CASE WHEN rerror_rate IS NULL THEN NULL WHEN isnan(rerror_rate) THEN 'HIGH' WHEN rerror_rate < 0.33 THEN 'LOW' WHEN rerror_rate < 0.66 THEN 'MEDIUM' ELSE 'HIGH' END),
                'srv_rerror_rate=' || (CASE WHEN srv_rerror_rate IS NULL THEN NULL WHEN isnan(srv_rerror_rate) THEN 'HIGH' WHEN srv_rerror_rate < 0.33 THEN 'LOW' WHEN srv_rerror_rate < 0.66 THEN 'MEDIUM' ELSE 'HIGH' END),
                'same_srv_rate=' || (CASE WHEN same_srv_rate IS NULL THEN NULL WHEN isnan(same_srv_rate) THEN 'HIGH' WHEN same_srv_rate < 0.33 THEN 'LOW' WHEN same_srv_rate < 0.66 THEN 'MEDIUM' ELSE 'HIGH' END),
                'diff_srv_rate=' || (CASE WHEN diff_srv_rate IS NULL THEN NULL WHEN isnan(diff_srv_rate) THEN 'HIGH' WHEN diff_srv_rate < 0.33 THEN 'LOW' WHEN diff_srv_rate < 0.66 THEN 'MEDIUM' ELSE 'HIGH' END),
                'srv_diff_host_rate=' || (CASE WHEN srv_diff_host_rate IS NULL THEN NULL WHEN isnan(srv_diff_host_rate) THEN 'HIGH' WHEN srv_diff_host_rate < 0.33 THEN 'LOW' WHEN srv_diff_host_rate < 0.66 THEN 'MEDIUM' ELSE 'HIGH' END),
                'dst_host_same_srv_rate=' || (CASE WHEN dst_host_same_srv_rate IS NULL THEN NULL WHEN isnan(dst_host_same_srv_rate) THEN 'HIGH' WHEN dst_host_same_srv_rate < 0.33 THEN 'LOW' WHEN dst_host_same_srv_rate < 0.66 THEN 'MEDIUM' ELSE 'HIGH' END),
                'dst_host_diff_srv_rate=' || (CASE WHEN dst_host_diff_srv_rate IS NULL THEN NULL WHEN isnan(dst_host_diff_srv_rate) THEN 'HIGH' WHEN dst_host_diff_srv_rate < 0.33 THEN 'LOW' WHEN dst_host_diff_srv_rate < 0.66 THEN 'MEDIUM' ELSE 'HIGH' END),
                'dst_host_same_src_port_rate=' || (CASE WHEN dst_host_same_src_port_rate IS NULL THEN NULL WHEN isnan(dst_host_same_src_port_rate) THEN 'HIGH' WHEN dst_host_same_src_port_rate < 0.33 THEN 'LOW' WHEN dst_host_same_src_port_rate < 0.66 THEN 'MEDIUM' ELSE 'HIGH' END),
                'dst_host_srv_diff_host_rate=' || (CASE WHEN dst_host_srv_diff_host_rate IS NULL THEN NULL WHEN isnan(dst_host_srv_diff_host_rate) THEN 'HIGH' WHEN dst_host_srv_diff_host_rate < 0.33 THEN 'LOW' WHEN dst_host_srv_diff_host_rate < 0.66 THEN 'MEDIUM' ELSE 'HIGH' END),
                'dst_host_serror_rate=' || (CASE WHEN dst_host_serror_rate IS NULL THEN NULL WHEN isnan(dst_host_serror_rate) THEN 'HIGH' WHEN dst_host_serror_rate < 0.33 THEN 'LOW' WHEN dst_host_serror_rate < 0.66 THEN 'MEDIUM' ELSE 'HIGH' END),
                'dst_host_srv_serror_rate=' || (CASE WHEN dst_host_srv_serror_rate IS NULL THEN NULL WHEN isnan(dst_host_srv_serror_rate) THEN 'HIGH' WHEN dst_host_srv_serror_rate < 0.33 THEN 'LOW' WHEN dst_host_srv_serror_rate < 0.66 THEN 'MEDIUM' ELSE 'HIGH' END),
                'dst_host_rerror_rate=' || (CASE WHEN dst_host_rerror_rate IS NULL THEN NULL WHEN isnan(dst_host_rerror_rate) THEN 'HIGH' WHEN dst_host_rerror_rate < 0.33 THEN 'LOW' WHEN dst_host_rerror_rate < 0.66 THEN 'MEDIUM' ELSE 'HIGH' END),
                'dst_host_srv_rerror_rate=' || (CASE WHEN dst_host_srv_rerror_rate IS NULL THEN NULL WHEN isnan(dst_host_srv_rerror_rate) THEN 'HIGH' WHEN dst_host_srv_rerror_rate < 0.33 THEN 'LOW' WHEN dst_host_srv_rerror_rate < 0.66 THEN 'MEDIUM' ELSE 'HIGH' END)]) AS item,
         unnest(range(22)) AS pos
  FROM missed
), total AS (SELECT count(DISTINCT rid) FILTER (attack) AS attacks FROM rec),
often AS (  -- only items that cover enough attacks can be part of a condition that does
  SELECT rid, attack, item, pos FROM rec WHERE (pos, item) IN (
    SELECT (pos, item) FROM rec, total WHERE item IS NOT NULL GROUP BY pos, item, total.attacks HAVING count_if(attack) / total.attacks >= 0.05)
), covered AS (
  SELECT [item] AS parts, count_if(attack) AS attacks, count_if(NOT attack) AS normals FROM often GROUP BY ALL
  UNION ALL SELECT [a.item, b.item], count_if(a.attack), count_if(NOT a.attack) FROM often a JOIN often b ON a.rid = b.rid AND a.pos < b.pos GROUP BY ALL
  UNION ALL SELECT [a.item, b.item, c.item], count_if(a.attack), count_if(NOT a.attack)
  FROM often a JOIN often b ON a.rid = b.rid AND a.pos < b.pos JOIN often c ON a.rid = c.rid AND b.pos < c.pos GROUP BY ALL
), good AS (
  SELECT parts, covered.attacks, normals FROM covered, total
  WHERE covered.attacks / total.attacks >= 0.05 AND covered.attacks / (covered.attacks + normals) >= 0.9
)
SELECT array_to_string(parts, ' AND ') AS condition, attacks, normals, attacks / (attacks + normals) AS attack_share
FROM good WHERE NOT EXISTS (FROM good g WHERE len(g.parts) < len(good.parts) AND list_has_all(good.parts, g.parts))
