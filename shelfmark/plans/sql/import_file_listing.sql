-- Downloads with checksums cleared and /cat/ rows refreshed from each path's latest scan.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_link
                               ORDER BY scanned_at DESC, file_size DESC NULLS LAST, file_md5 DESC NULLS LAST) AS rn
  FROM stored_files
), listing AS (
  SELECT file_link, file_size, left(file_md5, 32) AS md5 FROM ranked WHERE rn = 1 AND starts_with(file_link, '/cat/')
)
SELECT d.id, d.entry_id, d.release_seq, d.file_link,
       CASE WHEN l.file_link IS NOT NULL THEN l.file_size ELSE d.file_size END AS file_size,
       CASE WHEN l.file_link IS NOT NULL THEN l.md5 END AS file_md5,
       d.filetype_id, d.machinetype_id, d.scr_border, d.is_demo
FROM downloads d LEFT JOIN listing l ON l.file_link = d.file_link
