-- All pairs of releases of an existing entry where the earlier release has the later year.
SELECT r1.entry_id, r1.release_seq AS seq1, r1.release_year AS year1, r2.release_seq AS seq2, r2.release_year AS year2
FROM releases r1 JOIN releases r2 ON r2.entry_id = r1.entry_id
WHERE r1.release_seq < r2.release_seq AND r1.release_year > r2.release_year
  AND r1.entry_id IN (SELECT id FROM entries)
