-- Ids of each of four contiguous slices, as an array and joined without a separator.
WITH s AS (SELECT id, CAST(floor((row_number() OVER (ORDER BY id) - 1) * 4 / count(*) OVER ()) AS INT) AS slice FROM people)
SELECT slice, list(id ORDER BY id) AS ids, string_agg(CAST(id AS VARCHAR), '' ORDER BY id) AS joined FROM s GROUP BY slice
