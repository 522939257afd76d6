-- For every request, the addresses of its account in the ten minutes up to it.
WITH r AS (SELECT DISTINCT request_id, user_id, ts, client_ip FROM access_log WHERE user_id IS NOT NULL),
a AS (SELECT *, CASE WHEN regexp_full_match(client_ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
          AND CAST(split_part(client_ip, '.', 1) AS INT) <= 255 AND CAST(split_part(client_ip, '.', 2) AS INT) <= 255
          AND CAST(split_part(client_ip, '.', 3) AS INT) <= 255 AND CAST(split_part(client_ip, '.', 4) AS INT) <= 255
     THEN CAST(split_part(client_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(client_ip, '.', 2) AS BIGINT) * 65536
          + CAST(split_part(client_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(client_ip, '.', 4) AS BIGINT) END AS ip_num
      FROM r),
n AS (SELECT x.user_id, x.ts, count(DISTINCT y.ip_num) AS addresses
      FROM a x JOIN a y ON x.user_id = y.user_id AND y.ts > x.ts - INTERVAL 10 MINUTE AND y.ts <= x.ts
      WHERE x.ip_num IS NOT NULL AND y.ip_num IS NOT NULL GROUP BY x.user_id, x.ts)
SELECT user_id, max(addresses) AS addresses, arg_min(ts, (-addresses, ts)) AS reached_at
FROM n GROUP BY user_id HAVING max(addresses) >= 2
