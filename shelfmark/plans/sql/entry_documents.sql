SELECT e.id AS entry_id, e.title, e.genretype_id, e.machinetype_id,
    coalesce((SELECT list(l.name ORDER BY a.author_seq) FROM authors a JOIN cat_labels l ON l.id = a.label_id
        WHERE a.entry_id = e.id), []) AS authors,
    coalesce((SELECT list({'release_seq': r.release_seq, 'release_year': r.release_year, 'publishers': coalesce(p.names, [])}
            ORDER BY r.release_seq)
        FROM releases r LEFT JOIN (SELECT p.entry_id, p.release_seq, list(l.name ORDER BY p.publisher_seq) AS names
            FROM publishers p JOIN cat_labels l ON l.id = p.label_id GROUP BY ALL) p
        ON p.entry_id = r.entry_id AND p.release_seq = r.release_seq WHERE r.entry_id = e.id), []) AS releases,
    coalesce((SELECT list(DISTINCT c.alias ORDER BY c.alias) FROM contents c
        WHERE c.entry_id = e.id AND c.alias IS NOT NULL), []) AS aliases,
    coalesce((SELECT list(d.file_link ORDER BY d.id) FROM downloads d WHERE d.entry_id = e.id), []) AS files
FROM entries e
