-- Archive tree: dangling /nvg/ downloads and untracked /nvg/soft/ files other than message files.
SELECT 'dangling' AS kind, id, file_link FROM downloads d
WHERE starts_with(file_link, '/nvg/') AND NOT EXISTS (SELECT 1 FROM stored_files s WHERE s.file_link = d.file_link)
UNION ALL
SELECT DISTINCT 'untracked', CAST(NULL AS BIGINT), file_link FROM stored_files s
WHERE starts_with(file_link, '/nvg/soft/') AND NOT ends_with(file_link, '.message')
  AND NOT EXISTS (SELECT 1 FROM downloads d WHERE d.file_link = s.file_link)
