-- Per catalogue table: rows, rows with a NULL first column, and repeated ids.
SELECT 'entries' AS table_name, (SELECT count(*) FROM entries) AS row_count,
       (SELECT count(*) FROM entries WHERE id IS NULL) AS null_key_rows, CAST((SELECT count(*) FROM (SELECT id FROM entries WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys
UNION ALL
SELECT 'cat_labels' AS table_name, (SELECT count(*) FROM cat_labels) AS row_count,
       (SELECT count(*) FROM cat_labels WHERE id IS NULL) AS null_key_rows, CAST((SELECT count(*) FROM (SELECT id FROM cat_labels WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys
UNION ALL
SELECT 'releases' AS table_name, (SELECT count(*) FROM releases) AS row_count,
       (SELECT count(*) FROM releases WHERE entry_id IS NULL) AS null_key_rows, CAST(0 AS BIGINT) AS duplicate_keys
UNION ALL
SELECT 'authors' AS table_name, (SELECT count(*) FROM authors) AS row_count,
       (SELECT count(*) FROM authors WHERE entry_id IS NULL) AS null_key_rows, CAST(0 AS BIGINT) AS duplicate_keys
UNION ALL
SELECT 'publishers' AS table_name, (SELECT count(*) FROM publishers) AS row_count,
       (SELECT count(*) FROM publishers WHERE entry_id IS NULL) AS null_key_rows, CAST(0 AS BIGINT) AS duplicate_keys
UNION ALL
SELECT 'contents' AS table_name, (SELECT count(*) FROM contents) AS row_count,
       (SELECT count(*) FROM contents WHERE container_id IS NULL) AS null_key_rows, CAST(0 AS BIGINT) AS duplicate_keys
UNION ALL
SELECT 'relations' AS table_name, (SELECT count(*) FROM relations) AS row_count,
       (SELECT count(*) FROM relations WHERE entry_id IS NULL) AS null_key_rows, CAST(0 AS BIGINT) AS duplicate_keys
UNION ALL
SELECT 'issues' AS table_name, (SELECT count(*) FROM issues) AS row_count,
       (SELECT count(*) FROM issues WHERE id IS NULL) AS null_key_rows, CAST((SELECT count(*) FROM (SELECT id FROM issues WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys
UNION ALL
SELECT 'magazines' AS table_name, (SELECT count(*) FROM magazines) AS row_count,
       (SELECT count(*) FROM magazines WHERE id IS NULL) AS null_key_rows, CAST((SELECT count(*) FROM (SELECT id FROM magazines WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys
UNION ALL
SELECT 'magrefs' AS table_name, (SELECT count(*) FROM magrefs) AS row_count,
       (SELECT count(*) FROM magrefs WHERE id IS NULL) AS null_key_rows, CAST((SELECT count(*) FROM (SELECT id FROM magrefs WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys
UNION ALL
SELECT 'downloads' AS table_name, (SELECT count(*) FROM downloads) AS row_count,
       (SELECT count(*) FROM downloads WHERE id IS NULL) AS null_key_rows, CAST((SELECT count(*) FROM (SELECT id FROM downloads WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys
