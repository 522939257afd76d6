-- Customers of one age whose names agree in lower case, composed form and single spaces.
WITH k AS (SELECT trim(regexp_replace(nfc_normalize(lower(name)), ' +', ' ', 'g'), ' ') AS name_key, people AS customer, age, id
           FROM people WHERE name IS NOT NULL AND age IS NOT NULL)
SELECT name_key, age, count(*) AS n, list(customer ORDER BY id) AS members FROM k GROUP BY name_key, age HAVING count(*) > 1
