-- Issue-tied non-covertape entries, not original elsewhere, whose release 0 date differs from the issue's.
SELECT e.id, e.title, e.issue_id
FROM entries e JOIN issues i ON i.id = e.issue_id
WHERE coalesce(e.genretype_id, -1) <> 81
  AND NOT EXISTS (SELECT 1 FROM contents c WHERE c.entry_id = e.id AND c.is_original = 1)
  AND NOT EXISTS (SELECT 1 FROM magrefs r WHERE r.entry_id = e.id AND r.is_original = 1)
  AND EXISTS (SELECT 1 FROM releases r WHERE r.entry_id = e.id AND r.release_seq = 0
              AND (r.release_year IS DISTINCT FROM i.date_year OR r.release_month IS DISTINCT FROM i.date_month
                   OR r.release_day IS DISTINCT FROM i.date_day))
