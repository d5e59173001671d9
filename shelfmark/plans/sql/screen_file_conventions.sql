-- Screen downloads with a bad border, name or size, one row per problem.
WITH d AS (
  SELECT d.*, coalesce(d.machinetype_id, e.machinetype_id) AS m, replace(e.title, ' ', '') AS bare_title,
         regexp_matches(d.file_link, '/cat/games/entries/[0-9]*/[0-9]{3}') AS in_tree
  FROM downloads d JOIN entries e ON e.id = d.entry_id
)
SELECT entry_id, id AS download_id, file_link, 'border' AS problem FROM d
WHERE m BETWEEN 18 AND 24 AND filetype_id BETWEEN 1 AND 3 AND scr_border <> 7
UNION ALL
SELECT entry_id, id, file_link, 'load_name' FROM d
WHERE filetype_id = 1 AND in_tree AND NOT regexp_matches(file_link, '^/cat/games/entries/[0-9]{7}/[0-9]{7}-load-[0-9]\.')
UNION ALL
SELECT entry_id, id, file_link, 'run_name' FROM d
WHERE filetype_id = 2 AND in_tree AND NOT regexp_matches(file_link, '^/cat/games/entries/[0-9]{7}/[0-9]{7}-run-[0-9]\.')
  AND NOT contains(file_link, '-RUN-')
UNION ALL
SELECT entry_id, id, file_link, 'open_name' FROM d
WHERE filetype_id = 3 AND in_tree AND NOT regexp_matches(file_link, '^/cat/games/entries/[0-9]{7}/[0-9]{7}-open-[0-9]\.')
  AND NOT coalesce(contains(file_link, '/' || bare_title || '-OPEN-'), false)
UNION ALL
SELECT entry_id, id, file_link, 'size' FROM d
WHERE ends_with(file_link, '.scr') AND file_size IS NOT NULL AND file_size NOT IN (6912, 6928, 6976, 12288, 12289)
