-- Current person table: the greatest-lsn change per id unless it is a delete.
SELECT id, title, first_name, last_name, email, modifieddate
FROM (SELECT DISTINCT ON (id) * FROM {{person_changes_unwrapped}} u ORDER BY id, lsn DESC)
WHERE NOT deleted
