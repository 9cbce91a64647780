SELECT conn_id, (lower(regexp_replace(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.$', '')) <> 'normal') AS is_attack, CASE WHEN (lower(regexp_replace(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.$', '')) <> 'normal') THEN 'attack' WHEN NOT (lower(regexp_replace(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.$', '')) <> 'normal') THEN 'normal' END AS cls,
  CAST((lower(regexp_replace(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.$', '')) <> 'normal') AS DOUBLE) AS target FROM conn_log
