WITH counted AS (
    SELECT r.release_year, e.machinetype_id, EXISTS (SELECT 1 FROM downloads d
        WHERE d.entry_id = e.id AND d.filetype_id IN (8, 10, 11, 17) AND d.is_demo = 0) AS kept
    FROM entries e LEFT JOIN releases r ON r.entry_id = e.id AND r.release_seq = 0
    WHERE coalesce(e.genretype_id, 0) < 80 AND coalesce(e.availabletype_id, '') NOT IN ('N', 'R', '*')),
leveled AS (
    SELECT 'all' AS level, NULL::SMALLINT AS release_year, NULL::BIGINT AS machinetype_id, kept FROM counted
    UNION ALL SELECT 'year', release_year, NULL, kept FROM counted
    UNION ALL SELECT 'machine', release_year, machinetype_id, kept FROM counted)
SELECT level, release_year, machinetype_id, count(*) AS entries, count(*) FILTER (kept) AS preserved,
    count(*) FILTER (NOT kept) AS missing, count(*) FILTER (kept) / count(*) AS share
FROM leveled GROUP BY ALL
