-- Every slash of a page ends one of its sections.
WITH r AS (SELECT DISTINCT request_id, translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, split_part(path, '?', 1) AS page, client_ip, bytes_sent FROM access_log),
a AS (SELECT *, CASE WHEN regexp_full_match(client_ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
          AND CAST(split_part(client_ip, '.', 1) AS INT) <= 255 AND CAST(split_part(client_ip, '.', 2) AS INT) <= 255
          AND CAST(split_part(client_ip, '.', 3) AS INT) <= 255 AND CAST(split_part(client_ip, '.', 4) AS INT) <= 255
     THEN CAST(split_part(client_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(client_ip, '.', 2) AS BIGINT) * 65536
          + CAST(split_part(client_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(client_ip, '.', 4) AS BIGINT) END AS ip_num
      FROM r),
s AS (SELECT *, unnest(list_filter(range(1, length(page) + 1), lambda i: page[i] = '/')) AS cut FROM a)
SELECT host, page[1:cut] AS section, count(*) AS requests, count(DISTINCT ip_num) AS clients, CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS bytes
FROM s GROUP BY host, page[1:cut]
