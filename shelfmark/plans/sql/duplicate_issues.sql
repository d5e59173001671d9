-- Pairs of issues of one magazine that look like the same issue.
SELECT a.id AS id1, b.id AS id2,
       CASE WHEN a.number IS NOT NULL THEN 'numbered' ELSE 'unnumbered' END AS kind
FROM issues a JOIN issues b ON a.magazine_id = b.magazine_id AND a.id < b.id
WHERE a.volume IS NOT DISTINCT FROM b.volume
  AND coalesce(a.special, '') = coalesce(b.special, '')
  AND coalesce(a.supplement, '') = coalesce(b.supplement, '')
  AND ((a.number IS NOT NULL AND b.number IS NOT NULL AND a.number = b.number
        AND a.date_year IS NOT DISTINCT FROM b.date_year)
    OR (a.number IS NULL AND b.number IS NULL
        AND a.date_year IS NOT DISTINCT FROM b.date_year
        AND a.date_month IS NOT DISTINCT FROM b.date_month
        AND a.date_day IS NOT DISTINCT FROM b.date_day))
