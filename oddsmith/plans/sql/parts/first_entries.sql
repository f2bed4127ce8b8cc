SELECT order_id, * EXCLUDE (order_id) FROM credit_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY entry_id) = 1
