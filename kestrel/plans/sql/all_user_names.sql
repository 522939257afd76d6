WITH typed AS (
  SELECT file_name, line_no, line,
         CASE WHEN line IS NULL OR regexp_full_match(line, '\s*') THEN 'blank'
              WHEN json_valid(line) AND json_type(line) = 'OBJECT'
               AND (json_type(line, '$.name') IS NULL OR json_type(line, '$.name') IN ('VARCHAR', 'NULL'))
               AND (json_type(line, '$.age') IS NULL OR json_type(line, '$.age') IN ('BIGINT', 'NULL')
                    OR (json_type(line, '$.age') = 'UBIGINT' AND TRY_CAST(json_extract(line, '$.age') AS BIGINT) IS NOT NULL))
              THEN 'accepted' ELSE 'rejected' END AS status
  FROM user_records),
users AS (
  SELECT CAST(json_extract(line, '$.age') AS BIGINT) AS age, json_extract_string(line, '$.name') AS name
  FROM typed WHERE status = 'accepted')
-- Customer and JSON user names with their source.
SELECT name, 'people' AS source FROM people UNION ALL SELECT name, 'json' AS source FROM users
