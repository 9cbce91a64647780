WITH lab AS (SELECT *, md5('42:' || CAST(conn_id AS VARCHAR)) AS h FROM conn_log WHERE label IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (ORDER BY h, conn_id) AS rn, count(*) OVER () AS n FROM lab),
parts AS (SELECT *, CASE WHEN rn <= (n * 4) // 5 THEN 'train' ELSE 'test' END AS part FROM ranked)
SELECT conn_id, part FROM parts
