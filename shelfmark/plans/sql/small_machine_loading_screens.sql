-- Loading-screen downloads whose machine (the download's, else the entry's) is type 18 to 24.
SELECT d.entry_id, d.id AS download_id, d.file_link, coalesce(d.machinetype_id, e.machinetype_id) AS machinetype_id
FROM downloads d JOIN entries e ON e.id = d.entry_id
WHERE d.filetype_id = 1 AND coalesce(d.machinetype_id, e.machinetype_id) BETWEEN 18 AND 24
