-- Entries with at least two distinct targets under origin relation 'p' or 'u'.
SELECT entry_id, relationtype_id, count(DISTINCT original_id) AS targets
FROM relations WHERE relationtype_id IN ('p', 'u')
GROUP BY entry_id, relationtype_id
HAVING count(DISTINCT original_id) >= 2
