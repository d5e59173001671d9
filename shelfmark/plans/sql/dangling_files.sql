-- Downloads into /cat/ whose path is in no scan of the listing.
SELECT id, entry_id, file_link FROM downloads d
WHERE starts_with(file_link, '/cat/')
  AND NOT EXISTS (SELECT 1 FROM stored_files s WHERE s.file_link = d.file_link)
