-- Mirror tree: dangling /pub/ downloads and untracked mirror files outside the magazines folder.
SELECT 'dangling' AS kind, id, file_link FROM downloads d
WHERE starts_with(file_link, '/pub/') AND NOT EXISTS (SELECT 1 FROM stored_files s WHERE s.file_link = d.file_link)
UNION ALL
SELECT DISTINCT 'untracked', CAST(NULL AS BIGINT), file_link FROM stored_files s
WHERE starts_with(file_link, '/pub/') AND NOT starts_with(file_link, '/pub/magazines/')
  AND NOT EXISTS (SELECT 1 FROM downloads d WHERE d.file_link = s.file_link)
