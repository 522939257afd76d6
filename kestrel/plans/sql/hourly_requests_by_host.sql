-- Requests, distinct valid clients, 5xx responses and bytes per host and UTC hour.
WITH r AS (SELECT DISTINCT request_id, ts, host, client_ip, status, bytes_sent FROM access_log),
a AS (SELECT *, CASE WHEN regexp_full_match(client_ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
          AND CAST(split_part(client_ip, '.', 1) AS INT) <= 255 AND CAST(split_part(client_ip, '.', 2) AS INT) <= 255
          AND CAST(split_part(client_ip, '.', 3) AS INT) <= 255 AND CAST(split_part(client_ip, '.', 4) AS INT) <= 255
     THEN CAST(split_part(client_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(client_ip, '.', 2) AS BIGINT) * 65536
          + CAST(split_part(client_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(client_ip, '.', 4) AS BIGINT) END AS ip_num
      FROM r)
SELECT host, to_timestamp(CAST(floor(epoch(ts) / 3600) AS BIGINT) * 3600) AS hour, count(*) AS requests, count(DISTINCT ip_num) AS clients,
       count(CASE WHEN status BETWEEN 500 AND 599 THEN 1 END) AS errors,
       CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS bytes_sent
FROM a GROUP BY host, to_timestamp(CAST(floor(epoch(ts) / 3600) AS BIGINT) * 3600)
