-- The access log, unchanged.
SELECT * FROM access_log
