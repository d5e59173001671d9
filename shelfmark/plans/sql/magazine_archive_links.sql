-- Archive-mask URL for every issue of a magazine with an archive mask (no page is known).
WITH pieces AS (
  SELECT i.id AS issue_id, i.magazine_id, list_transform(regexp_extract_all(m.archive_mask, '\{[^{}]*\}|[^{]+|\{'), lambda p:
  CASE
    WHEN regexp_full_match(p, '\{[ivymdp][0-9]+\}') THEN (
      CASE WHEN length(CASE substr(p, 2, 1) WHEN 'i' THEN CAST(number AS VARCHAR) WHEN 'v' THEN CAST(volume AS VARCHAR)
                               WHEN 'y' THEN CAST(date_year AS VARCHAR) WHEN 'm' THEN CAST(date_month AS VARCHAR)
                               WHEN 'd' THEN CAST(date_day AS VARCHAR) WHEN 'p' THEN CAST(CAST(NULL AS SMALLINT) AS VARCHAR) END) >= CAST(substr(p, 3, length(p) - 3) AS INTEGER) THEN CASE substr(p, 2, 1) WHEN 'i' THEN CAST(number AS VARCHAR) WHEN 'v' THEN CAST(volume AS VARCHAR)
                               WHEN 'y' THEN CAST(date_year AS VARCHAR) WHEN 'm' THEN CAST(date_month AS VARCHAR)
                               WHEN 'd' THEN CAST(date_day AS VARCHAR) WHEN 'p' THEN CAST(CAST(NULL AS SMALLINT) AS VARCHAR) END
           ELSE lpad(CASE substr(p, 2, 1) WHEN 'i' THEN CAST(number AS VARCHAR) WHEN 'v' THEN CAST(volume AS VARCHAR)
                               WHEN 'y' THEN CAST(date_year AS VARCHAR) WHEN 'm' THEN CAST(date_month AS VARCHAR)
                               WHEN 'd' THEN CAST(date_day AS VARCHAR) WHEN 'p' THEN CAST(CAST(NULL AS SMALLINT) AS VARCHAR) END, CAST(substr(p, 3, length(p) - 3) AS INTEGER), '0') END)
    WHEN regexp_full_match(p, '\{M[0-9]+\}') THEN
      left(CASE WHEN date_month BETWEEN 1 AND 12 THEN
             ['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September',
              'October', 'November', 'December'][date_month] END,
           CAST(substr(p, 3, length(p) - 3) AS INTEGER))
    WHEN regexp_full_match(p, '\{[su].\}') THEN
      CASE WHEN (CASE WHEN substr(p, 2, 1) = 's' THEN special ELSE supplement END) IS NULL THEN ''
           ELSE substr(p, 3, 1) || (CASE WHEN substr(p, 2, 1) = 's' THEN special ELSE supplement END) END
    ELSE p
  END)
 AS ps
  FROM issues i JOIN magazines m ON m.id = i.magazine_id
  WHERE m.archive_mask IS NOT NULL
)
SELECT issue_id, magazine_id,
       CASE WHEN list_bool_or(list_transform(ps, lambda x: x IS NULL)) THEN NULL ELSE array_to_string(ps, '') END AS url
FROM pieces
