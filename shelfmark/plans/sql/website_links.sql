SELECT id AS entry_id, 3 AS website_id, 'https://www.example.com/item/' || repeat('0', greatest(0, 7 - length(id::VARCHAR))) || id AS url FROM entries
UNION SELECT id, 11, 'https://games.example.org/' || id || '/' FROM entries
UNION SELECT id, 25, 'https://tips.example.net/' || repeat('0', greatest(0, 4 - length(id::VARCHAR))) || id || '.html' FROM entries
UNION SELECT entry_id, ref.website_id, ref.link FROM (SELECT entry_id, unnest(webrefs) AS ref FROM entry_details)
WHERE ref.link IS NOT NULL AND entry_id IN (SELECT id FROM entries)
