-- The ten most requested pages of every host, hosts in small letters, paths without query string.
WITH r AS (SELECT DISTINCT request_id, host, path FROM access_log),
p AS (SELECT translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, split_part(path, '?', 1) AS page,
             count(*) AS requests FROM r GROUP BY ALL)
SELECT host, CAST(row_number() OVER (PARTITION BY host ORDER BY requests DESC, page) AS INT) AS rank, page, requests
FROM p QUALIFY rank <= 10
