-- Distinct stored paths under /cat/ that no download points to.
SELECT DISTINCT file_link FROM stored_files s
WHERE starts_with(file_link, '/cat/')
  AND NOT EXISTS (SELECT 1 FROM downloads d WHERE d.file_link = s.file_link)
