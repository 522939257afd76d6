-- Customers as name string, age bigint.
SELECT name, CAST(age AS BIGINT) AS age FROM people
