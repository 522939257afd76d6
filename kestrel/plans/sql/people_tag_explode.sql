-- One row per non-empty comma-separated tag with its position.
WITH t AS (SELECT id, list_filter(string_split(tags, ','), lambda x: x <> '') AS l FROM people WHERE tags IS NOT NULL)
SELECT id, CAST(generate_subscripts(l, 1) - 1 AS INT) AS pos, unnest(l) AS tag FROM t
