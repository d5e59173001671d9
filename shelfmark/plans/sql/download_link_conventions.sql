-- Downloads of existing entries breaking path conventions, one row per problem.
WITH d AS (
  SELECT * FROM downloads WHERE entry_id IN (SELECT id FROM entries)
), padded AS (
  SELECT *, CASE WHEN length(CAST(entry_id AS VARCHAR)) >= 7 THEN CAST(entry_id AS VARCHAR)
                 ELSE lpad(CAST(entry_id AS VARCHAR), 7, '0') END AS pid
  FROM d
)
SELECT entry_id, id AS download_id, file_link, 'remote_not_http' AS problem FROM padded
WHERE filetype_id = 0 AND NOT starts_with(file_link, 'http')
UNION ALL
SELECT entry_id, id, file_link, 'remote_itch' FROM padded WHERE filetype_id = 0 AND contains(file_link, 'itch.io')
UNION ALL
SELECT entry_id, id, file_link, 'source_type' FROM padded
WHERE contains(file_link, 'SourceCode') AND filetype_id NOT IN (32, 71)
UNION ALL
SELECT entry_id, id, file_link, 'wrong_folder' FROM padded
WHERE starts_with(file_link, '/cat/games/entries') AND NOT contains(file_link, pid)
