-- Downloads of existing entries linking into archive.org other than by its HTTPS download path.
SELECT d.entry_id, d.id AS download_id, d.file_link
FROM downloads d
WHERE d.entry_id IN (SELECT id FROM entries)
  AND contains(d.file_link, '/archive.org/')
  AND NOT starts_with(d.file_link, 'https://archive.org/download/')
