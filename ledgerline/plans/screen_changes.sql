-- Per change request: whether its sender is a known, active admin.
SELECT c.change_id, c.username,
       CASE WHEN u.username IS NULL THEN 'unknown_user'
            WHEN coalesce(u.disabled, false) THEN 'inactive_user'
            WHEN u.role <> 'admin' THEN 'forbidden'
            ELSE 'ok' END AS access
FROM product_changes c LEFT JOIN app_users u ON u.username = c.username
