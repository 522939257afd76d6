-- Distinct valid addresses per /24 network.
WITH a AS (SELECT DISTINCT CASE WHEN regexp_full_match(client_ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
          AND CAST(split_part(client_ip, '.', 1) AS INT) <= 255 AND CAST(split_part(client_ip, '.', 2) AS INT) <= 255
          AND CAST(split_part(client_ip, '.', 3) AS INT) <= 255 AND CAST(split_part(client_ip, '.', 4) AS INT) <= 255
     THEN CAST(split_part(client_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(client_ip, '.', 2) AS BIGINT) * 65536
          + CAST(split_part(client_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(client_ip, '.', 4) AS BIGINT) END AS ip_num FROM access_log)
SELECT (ip_num // 256) * 256 AS subnet, list_sort(list(ip_num)) AS addresses, CAST(count(*) AS INT) AS n_addresses
FROM a WHERE ip_num IS NOT NULL GROUP BY subnet
