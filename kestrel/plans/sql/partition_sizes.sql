-- Customers per slot id mod 8.
SELECT CAST(((id % 8) + 8) % 8 AS INT) AS slot, count(*) AS n_rows FROM people GROUP BY slot
