WITH untracked AS (
    SELECT DISTINCT file_link, regexp_extract(file_link, '^/cat/games/entries/([0-9]+)/', 1) AS folder,
        split_part(split_part(file_link, '/', -1), '.', 1) AS name
    FROM stored_files WHERE file_link[1:5] IN ('/cat/', '/pub/', '/nvg/') AND file_link NOT IN (SELECT file_link FROM downloads)),
keyed AS (
    SELECT u.file_link, e.id AS folder_id,
        replace(replace(replace(translate(lower(name), ' -.,"''/:!', ''), '[sam]', ''), '[', ''), ']', '') AS key
    FROM untracked u LEFT JOIN entries e ON e.id = TRY_CAST(u.folder AS BIGINT)),
titles AS (
    SELECT replace(replace(replace(translate(lower(title), ' -.,"''/:!', ''), '[sam]', ''), '[', ''), ']', '') AS key,
        count(*) AS n, min(id) AS id FROM entries GROUP BY 1)
SELECT file_link,
    CASE WHEN folder_id IS NOT NULL THEN 'folder' WHEN n > 0 THEN 'name' ELSE 'none' END AS method,
    CASE WHEN folder_id IS NOT NULL THEN folder_id WHEN n = 1 THEN t.id END AS entry_id,
    CASE WHEN folder_id IS NOT NULL THEN 1 ELSE coalesce(n, 0) END AS candidates
FROM keyed k LEFT JOIN titles t ON t.key = k.key AND k.key <> ''
