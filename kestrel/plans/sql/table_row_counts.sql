-- Rows of every input table.
SELECT 'access_log' AS table_name, count(*) AS n_rows FROM access_log
UNION ALL
SELECT 'word_messages' AS table_name, count(*) AS n_rows FROM word_messages
UNION ALL
SELECT 'order_messages' AS table_name, count(*) AS n_rows FROM order_messages
UNION ALL
SELECT 'text_lines' AS table_name, count(*) AS n_rows FROM text_lines
UNION ALL
SELECT 'people' AS table_name, count(*) AS n_rows FROM people
UNION ALL
SELECT 'user_records' AS table_name, count(*) AS n_rows FROM user_records
UNION ALL
SELECT 'weight_rules' AS table_name, count(*) AS n_rows FROM weight_rules
UNION ALL
SELECT 'blocklist' AS table_name, count(*) AS n_rows FROM blocklist
UNION ALL
SELECT 'order_counter' AS table_name, count(*) AS n_rows FROM order_counter
