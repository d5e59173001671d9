-- Content rows whose alias equals the entry's title.
SELECT e.id, e.title, c.container_id FROM contents c JOIN entries e ON e.id = c.entry_id WHERE c.alias = e.title
