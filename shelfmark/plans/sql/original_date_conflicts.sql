-- Release-0 dates (with a year) unlike release 0 of the lowest original container or book, or the lowest original issue.
WITH first_rel AS (SELECT DISTINCT entry_id, release_year, release_month, release_day FROM releases WHERE release_seq = 0),
base AS (SELECT e.id, e.title, r.* FROM entries e JOIN first_rel r ON r.entry_id = e.id WHERE r.release_year IS NOT NULL),
lowc AS (
    SELECT 'container' AS source, entry_id, min(container_id) AS source_id FROM contents
    WHERE is_original = 1 AND entry_id IS NOT NULL GROUP BY entry_id
    UNION ALL SELECT 'book', entry_id, min(listing.book_id) FROM (SELECT entry_id, unnest(typeins) AS listing FROM entry_details)
    WHERE listing.is_original = 1 GROUP BY entry_id),
lowi AS (SELECT entry_id, min(issue_id) AS source_id FROM magrefs WHERE is_original = 1 AND entry_id IS NOT NULL GROUP BY entry_id)
SELECT b.id, b.title, l.source, l.source_id FROM base b JOIN lowc l ON l.entry_id = b.id
JOIN first_rel s ON s.entry_id = l.source_id
WHERE b.release_year IS DISTINCT FROM s.release_year OR b.release_month IS DISTINCT FROM s.release_month
   OR b.release_day IS DISTINCT FROM s.release_day
UNION ALL
SELECT b.id, b.title, 'magazine', l.source_id FROM base b JOIN lowi l ON l.entry_id = b.id
JOIN issues i ON i.id = l.source_id JOIN magazines m ON m.id = i.magazine_id
WHERE b.release_year IS DISTINCT FROM i.date_year OR b.release_month IS DISTINCT FROM i.date_month
   OR b.release_day IS DISTINCT FROM i.date_day
