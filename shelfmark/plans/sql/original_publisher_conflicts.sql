-- Entries with a release-0 publisher and an original appearance; error above id 39000.
SELECT id, title, CASE WHEN id > 39000 THEN 'error' ELSE 'warning' END AS severity FROM entries e
WHERE EXISTS (SELECT 1 FROM publishers p WHERE p.entry_id = e.id AND p.release_seq = 0)
  AND (EXISTS (SELECT 1 FROM contents c WHERE c.entry_id = e.id AND c.is_original = 1)
       OR EXISTS (SELECT 1 FROM magrefs r WHERE r.entry_id = e.id AND r.is_original = 1)
       OR EXISTS (SELECT 1 FROM entry_details d WHERE d.entry_id = e.id
                  AND len(list_filter(d.typeins, lambda t: t.is_original = 1)) > 0))
