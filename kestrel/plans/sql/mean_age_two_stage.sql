-- Exact mean of the non-null ages and their number.
SELECT CAST(avg(age) AS DOUBLE) AS avg_age, count(age) AS n FROM people
