SELECT service, count(*) AS "rows", count_if((lower(regexp_replace(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.$', '')) <> 'normal')) AS attacks, count_if((lower(regexp_replace(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.$', '')) <> 'normal')) / count(*) AS attack_share
FROM conn_log WHERE label IS NOT NULL GROUP BY service
