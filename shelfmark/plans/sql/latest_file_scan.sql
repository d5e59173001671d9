-- Per stored path: the row with the latest scan (ties: largest size, then checksum) and the row count.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_link
                               ORDER BY scanned_at DESC, file_size DESC NULLS LAST, file_md5 DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY file_link) AS scans
  FROM stored_files
)
SELECT file_link, file_size, file_md5, CAST(scanned_at AS TIMESTAMP) AS scanned_at, scans FROM ranked WHERE rn = 1
