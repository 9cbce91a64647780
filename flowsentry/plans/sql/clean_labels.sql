SELECT conn_id, label, regexp_replace(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.$', '') AS clean_label FROM conn_log
