-- Release-0 currencies of entries that have an original appearance.
SELECT e.id, e.title, r.currency_id FROM entries e JOIN releases r ON r.entry_id = e.id
WHERE r.release_seq = 0 AND r.currency_id IS NOT NULL
  AND (EXISTS (SELECT 1 FROM contents c WHERE c.entry_id = e.id AND c.is_original = 1)
       OR EXISTS (SELECT 1 FROM magrefs m WHERE m.entry_id = e.id AND m.is_original = 1)
       OR EXISTS (SELECT 1 FROM entry_details d WHERE d.entry_id = e.id
                  AND len(list_filter(d.typeins, lambda t: t.is_original = 1)) > 0))
