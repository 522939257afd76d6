-- Four contiguous slices of the customers in id order.
SELECT id, CAST(floor((row_number() OVER (ORDER BY id) - 1) * 4 / count(*) OVER ()) AS INT) AS slice FROM people
