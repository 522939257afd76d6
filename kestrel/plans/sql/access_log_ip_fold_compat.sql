-- Each address folded part by part as acc = (acc << 8) | part in 64-bit two's complement,
-- trailing empty parts dropped, null for null or empty text or a part that is not a 64-bit integer.
WITH p AS (
  SELECT request_id, client_ip, regexp_replace(client_ip, '\.+$', '') AS trimmed FROM access_log),
s AS (
  SELECT request_id, client_ip, trimmed, string_split(trimmed, '.') AS parts FROM p),
f AS (
  SELECT request_id, client_ip, trimmed, parts,
         list_bool_and(list_transform(parts, lambda x: regexp_full_match(x, '[+-]?[0-9]+')
                                                     AND TRY_CAST(x AS BIGINT) IS NOT NULL)) AS valid,
         list_reduce(parts, lambda acc, x: (((acc << 8) & CAST(18446744073709551615 AS HUGEINT))
                                            | (CAST(TRY_CAST(x AS BIGINT) AS HUGEINT) & CAST(18446744073709551615 AS HUGEINT))),
                     CAST(0 AS HUGEINT)) AS folded
  FROM s)
SELECT request_id, client_ip,
       CASE WHEN client_ip IS NULL OR client_ip = '' THEN NULL
            WHEN trimmed = '' THEN CAST(0 AS BIGINT)
            WHEN valid THEN CAST(CASE WHEN folded >= CAST(9223372036854775808 AS HUGEINT)
                                      THEN folded - CAST(18446744073709551616 AS HUGEINT) ELSE folded END AS BIGINT)
       END AS ip_fold
FROM f
