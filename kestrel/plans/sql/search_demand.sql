-- Searches by their terms, with the files whose words include each term.
WITH r AS (SELECT DISTINCT request_id, path FROM access_log WHERE starts_with(path, '/search?')),
q AS (SELECT list_filter(string_split(substr(path, 9), '&'), lambda p: starts_with(p, 'q='))[1] AS piece FROM r),
t AS (SELECT list_filter(string_split_regex(lower(substr(piece, 3)), '[+ ]'), lambda w: w <> '') AS terms FROM q WHERE piece IS NOT NULL),
s AS (SELECT array_to_string(terms, ' ') AS query, any_value(terms) AS terms, count(*) AS searches FROM t WHERE len(terms) > 0 GROUP BY 1),
f AS (SELECT file_name, list(DISTINCT word) AS words FROM (SELECT file_name, unnest(string_split(lower(line), ' ')) AS word FROM text_lines) GROUP BY 1)
SELECT query, searches, (SELECT count(*) FROM f WHERE list_has_all(f.words, s.terms)) AS files FROM s
