-- Visits of each valid address: a request half an hour or more after the one before starts a new visit.
WITH r AS (SELECT DISTINCT request_id, ts, path, client_ip FROM access_log),
a AS (SELECT request_id, ts, path, CASE WHEN regexp_full_match(client_ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
          AND CAST(split_part(client_ip, '.', 1) AS INT) <= 255 AND CAST(split_part(client_ip, '.', 2) AS INT) <= 255
          AND CAST(split_part(client_ip, '.', 3) AS INT) <= 255 AND CAST(split_part(client_ip, '.', 4) AS INT) <= 255
     THEN CAST(split_part(client_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(client_ip, '.', 2) AS BIGINT) * 65536
          + CAST(split_part(client_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(client_ip, '.', 4) AS BIGINT) END AS ip_num
      FROM r),
s AS (SELECT *, coalesce(CAST(epoch_us(ts) - epoch_us(lag(ts) OVER w) >= 1800000000 AS INT), 1) AS starts
      FROM a WHERE ip_num IS NOT NULL WINDOW w AS (PARTITION BY ip_num ORDER BY ts, request_id)),
v AS (SELECT *, sum(starts) OVER (PARTITION BY ip_num ORDER BY ts, request_id) AS visit FROM s)
SELECT ip_num, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS requests,
       first(path ORDER BY ts, request_id) AS entry_path, last(path ORDER BY ts, request_id) AS exit_path
FROM v GROUP BY ip_num, visit
