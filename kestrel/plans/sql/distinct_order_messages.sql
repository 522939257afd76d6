-- Distinct rows of the order table.
SELECT DISTINCT * FROM order_messages
