-- Distinct requests per client address as logged.
SELECT client_ip, count(DISTINCT request_id) AS n FROM access_log GROUP BY client_ip
