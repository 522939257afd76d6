-- Name with two dashes appended; null reads null.
SELECT id, coalesce(name, 'null') || '--' AS name_tagged FROM people
