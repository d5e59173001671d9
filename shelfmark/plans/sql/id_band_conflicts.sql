-- Books (genres 90-95) and hardware (100-109) outside their id bands, and band ids of another genre.
SELECT id, title, genretype_id, 'book_outside_band' AS problem FROM entries
WHERE genretype_id BETWEEN 90 AND 95 AND id NOT BETWEEN 2000000 AND 2999999
UNION ALL
SELECT id, title, genretype_id, 'hardware_outside_band' FROM entries
WHERE genretype_id BETWEEN 100 AND 109 AND id NOT BETWEEN 1000000 AND 1999999
UNION ALL
SELECT id, title, genretype_id, 'book_band_not_book' FROM entries
WHERE id BETWEEN 2000000 AND 2999999 AND NOT coalesce(genretype_id BETWEEN 90 AND 95, false)
UNION ALL
SELECT id, title, genretype_id, 'hardware_band_not_hardware' FROM entries
WHERE id BETWEEN 1000000 AND 1999999 AND NOT coalesce(genretype_id BETWEEN 100 AND 109, false)
