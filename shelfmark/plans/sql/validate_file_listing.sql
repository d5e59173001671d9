-- Every listing row with its first rejection reason, and the checksum of usable rows.
WITH r AS (
  SELECT file_link, scanned_at, file_size, file_md5,
         CASE WHEN NOT (starts_with(file_link, '/cat/') OR starts_with(file_link, '/pub/') OR starts_with(file_link, '/nvg/'))
                THEN 'bad_path'
              WHEN file_size IS NULL THEN 'no_size'
              WHEN file_md5 IS NOT NULL AND NOT regexp_full_match(left(file_md5, 32), '[0-9a-f]{32}') THEN 'bad_md5'
         END AS reason
  FROM stored_files
)
SELECT file_link, CAST(scanned_at AS TIMESTAMP) AS scanned_at, file_size,
       CASE WHEN reason IS NULL AND file_md5 IS NOT NULL THEN left(file_md5, 32) END AS md5, reason
FROM r
