SELECT conn_id, is_guest_login, service FROM conn_log WHERE coalesce(is_guest_login AND service IN ('ftp', 'telnet'), false)
