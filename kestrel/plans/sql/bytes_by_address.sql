-- Requests, total and largest bytes per valid numeric address.
WITH r AS (SELECT DISTINCT request_id, client_ip, bytes_sent FROM access_log),
a AS (SELECT *, CASE WHEN regexp_full_match(client_ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
          AND CAST(split_part(client_ip, '.', 1) AS INT) <= 255 AND CAST(split_part(client_ip, '.', 2) AS INT) <= 255
          AND CAST(split_part(client_ip, '.', 3) AS INT) <= 255 AND CAST(split_part(client_ip, '.', 4) AS INT) <= 255
     THEN CAST(split_part(client_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(client_ip, '.', 2) AS BIGINT) * 65536
          + CAST(split_part(client_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(client_ip, '.', 4) AS BIGINT) END AS ip_num FROM r)
SELECT ip_num, count(*) AS requests, CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS total_bytes,
       max(bytes_sent) AS max_bytes
FROM a WHERE ip_num IS NOT NULL GROUP BY ip_num
