-- Every distinct order record once.
SELECT DISTINCT * FROM order_messages
