-- Position of every customer by age ascending, nulls last, ties by id.
SELECT id, age, row_number() OVER (ORDER BY age ASC NULLS LAST, id) AS pos FROM people
