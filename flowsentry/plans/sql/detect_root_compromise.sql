SELECT conn_id, root_shell, num_root, logged_in FROM conn_log WHERE coalesce(root_shell OR (num_root > 0 AND logged_in), false)
