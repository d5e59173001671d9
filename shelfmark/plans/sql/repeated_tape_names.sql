-- Tape archive base names held by more than one download in the entries tree.
SELECT regexp_extract(file_link, '[^/]*$') AS base_name, count(*) AS copies
FROM downloads
WHERE starts_with(file_link, '/cat/games/entries/')
  AND (ends_with(file_link, '.tap.zip') OR ends_with(file_link, '.tzx.zip'))
GROUP BY 1 HAVING count(*) > 1
