-- The change requests as stored.
SELECT change_id, ts, username, op, ProductKey, body FROM product_changes
