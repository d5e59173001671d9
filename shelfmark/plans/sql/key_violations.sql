-- Primary keys violated by a NULL or a repeat; foreign keys by a value missing from the target.
SELECT 'entries.id' AS constraint_name, coalesce(CAST(id AS VARCHAR), 'null') AS key_text, count(*) AS rows
FROM entries GROUP BY id HAVING count(*) > 1 OR bool_or(id IS NULL)
UNION ALL
SELECT 'cat_labels.id' AS constraint_name, coalesce(CAST(id AS VARCHAR), 'null') AS key_text, count(*) AS rows
FROM cat_labels GROUP BY id HAVING count(*) > 1 OR bool_or(id IS NULL)
UNION ALL
SELECT 'issues.id' AS constraint_name, coalesce(CAST(id AS VARCHAR), 'null') AS key_text, count(*) AS rows
FROM issues GROUP BY id HAVING count(*) > 1 OR bool_or(id IS NULL)
UNION ALL
SELECT 'magazines.id' AS constraint_name, coalesce(CAST(id AS VARCHAR), 'null') AS key_text, count(*) AS rows
FROM magazines GROUP BY id HAVING count(*) > 1 OR bool_or(id IS NULL)
UNION ALL
SELECT 'magrefs.id' AS constraint_name, coalesce(CAST(id AS VARCHAR), 'null') AS key_text, count(*) AS rows
FROM magrefs GROUP BY id HAVING count(*) > 1 OR bool_or(id IS NULL)
UNION ALL
SELECT 'downloads.id' AS constraint_name, coalesce(CAST(id AS VARCHAR), 'null') AS key_text, count(*) AS rows
FROM downloads GROUP BY id HAVING count(*) > 1 OR bool_or(id IS NULL)
UNION ALL
SELECT 'releases(entry_id,release_seq)' AS constraint_name, coalesce(CAST(entry_id AS VARCHAR), 'null') || ',' || coalesce(CAST(release_seq AS VARCHAR), 'null') AS key_text, count(*) AS rows
FROM releases GROUP BY entry_id, release_seq HAVING count(*) > 1 OR bool_or(entry_id IS NULL OR release_seq IS NULL)
UNION ALL
SELECT 'authors(entry_id,author_seq)' AS constraint_name, coalesce(CAST(entry_id AS VARCHAR), 'null') || ',' || coalesce(CAST(author_seq AS VARCHAR), 'null') AS key_text, count(*) AS rows
FROM authors GROUP BY entry_id, author_seq HAVING count(*) > 1 OR bool_or(entry_id IS NULL OR author_seq IS NULL)
UNION ALL
SELECT 'publishers(entry_id,release_seq,publisher_seq)' AS constraint_name, coalesce(CAST(entry_id AS VARCHAR), 'null') || ',' || coalesce(CAST(release_seq AS VARCHAR), 'null') || ',' || coalesce(CAST(publisher_seq AS VARCHAR), 'null') AS key_text, count(*) AS rows
FROM publishers GROUP BY entry_id, release_seq, publisher_seq HAVING count(*) > 1 OR bool_or(entry_id IS NULL OR release_seq IS NULL OR publisher_seq IS NULL)
UNION ALL
SELECT 'releases.entry_id->entries.id', coalesce(CAST(x.entry_id AS VARCHAR), 'null'), count(*)
FROM releases x WHERE x.entry_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM entries y WHERE y.id = x.entry_id)
GROUP BY x.entry_id
UNION ALL
SELECT 'authors.entry_id->entries.id', coalesce(CAST(x.entry_id AS VARCHAR), 'null'), count(*)
FROM authors x WHERE x.entry_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM entries y WHERE y.id = x.entry_id)
GROUP BY x.entry_id
UNION ALL
SELECT 'publishers.entry_id->entries.id', coalesce(CAST(x.entry_id AS VARCHAR), 'null'), count(*)
FROM publishers x WHERE x.entry_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM entries y WHERE y.id = x.entry_id)
GROUP BY x.entry_id
UNION ALL
SELECT 'downloads.entry_id->entries.id', coalesce(CAST(x.entry_id AS VARCHAR), 'null'), count(*)
FROM downloads x WHERE x.entry_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM entries y WHERE y.id = x.entry_id)
GROUP BY x.entry_id
UNION ALL
SELECT 'relations.entry_id->entries.id', coalesce(CAST(x.entry_id AS VARCHAR), 'null'), count(*)
FROM relations x WHERE x.entry_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM entries y WHERE y.id = x.entry_id)
GROUP BY x.entry_id
UNION ALL
SELECT 'relations.original_id->entries.id', coalesce(CAST(x.original_id AS VARCHAR), 'null'), count(*)
FROM relations x WHERE x.original_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM entries y WHERE y.id = x.original_id)
GROUP BY x.original_id
UNION ALL
SELECT 'magrefs.entry_id->entries.id', coalesce(CAST(x.entry_id AS VARCHAR), 'null'), count(*)
FROM magrefs x WHERE x.entry_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM entries y WHERE y.id = x.entry_id)
GROUP BY x.entry_id
UNION ALL
SELECT 'contents.container_id->entries.id', coalesce(CAST(x.container_id AS VARCHAR), 'null'), count(*)
FROM contents x WHERE x.container_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM entries y WHERE y.id = x.container_id)
GROUP BY x.container_id
UNION ALL
SELECT 'contents.entry_id->entries.id', coalesce(CAST(x.entry_id AS VARCHAR), 'null'), count(*)
FROM contents x WHERE x.entry_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM entries y WHERE y.id = x.entry_id)
GROUP BY x.entry_id
UNION ALL
SELECT 'authors.label_id->cat_labels.id', coalesce(CAST(x.label_id AS VARCHAR), 'null'), count(*)
FROM authors x WHERE x.label_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cat_labels y WHERE y.id = x.label_id)
GROUP BY x.label_id
UNION ALL
SELECT 'authors.team_id->cat_labels.id', coalesce(CAST(x.team_id AS VARCHAR), 'null'), count(*)
FROM authors x WHERE x.team_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cat_labels y WHERE y.id = x.team_id)
GROUP BY x.team_id
UNION ALL
SELECT 'publishers.label_id->cat_labels.id', coalesce(CAST(x.label_id AS VARCHAR), 'null'), count(*)
FROM publishers x WHERE x.label_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cat_labels y WHERE y.id = x.label_id)
GROUP BY x.label_id
UNION ALL
SELECT 'contents.label_id->cat_labels.id', coalesce(CAST(x.label_id AS VARCHAR), 'null'), count(*)
FROM contents x WHERE x.label_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cat_labels y WHERE y.id = x.label_id)
GROUP BY x.label_id
UNION ALL
SELECT 'issues.label_id->cat_labels.id', coalesce(CAST(x.label_id AS VARCHAR), 'null'), count(*)
FROM issues x WHERE x.label_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cat_labels y WHERE y.id = x.label_id)
GROUP BY x.label_id
UNION ALL
SELECT 'issues.label2_id->cat_labels.id', coalesce(CAST(x.label2_id AS VARCHAR), 'null'), count(*)
FROM issues x WHERE x.label2_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cat_labels y WHERE y.id = x.label2_id)
GROUP BY x.label2_id
UNION ALL
SELECT 'magrefs.label_id->cat_labels.id', coalesce(CAST(x.label_id AS VARCHAR), 'null'), count(*)
FROM magrefs x WHERE x.label_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cat_labels y WHERE y.id = x.label_id)
GROUP BY x.label_id
UNION ALL
SELECT 'cat_labels.owner_id->cat_labels.id', coalesce(CAST(x.owner_id AS VARCHAR), 'null'), count(*)
FROM cat_labels x WHERE x.owner_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cat_labels y WHERE y.id = x.owner_id)
GROUP BY x.owner_id
UNION ALL
SELECT 'cat_labels.from_id->cat_labels.id', coalesce(CAST(x.from_id AS VARCHAR), 'null'), count(*)
FROM cat_labels x WHERE x.from_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cat_labels y WHERE y.id = x.from_id)
GROUP BY x.from_id
UNION ALL
SELECT 'entries.issue_id->issues.id', coalesce(CAST(x.issue_id AS VARCHAR), 'null'), count(*)
FROM entries x WHERE x.issue_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM issues y WHERE y.id = x.issue_id)
GROUP BY x.issue_id
UNION ALL
SELECT 'magrefs.issue_id->issues.id', coalesce(CAST(x.issue_id AS VARCHAR), 'null'), count(*)
FROM magrefs x WHERE x.issue_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM issues y WHERE y.id = x.issue_id)
GROUP BY x.issue_id
UNION ALL
SELECT 'issues.parent_id->issues.id', coalesce(CAST(x.parent_id AS VARCHAR), 'null'), count(*)
FROM issues x WHERE x.parent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM issues y WHERE y.id = x.parent_id)
GROUP BY x.parent_id
UNION ALL
SELECT 'issues.magazine_id->magazines.id', coalesce(CAST(x.magazine_id AS VARCHAR), 'null'), count(*)
FROM issues x WHERE x.magazine_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM magazines y WHERE y.id = x.magazine_id)
GROUP BY x.magazine_id
UNION ALL
SELECT 'downloads(entry_id,release_seq)->releases(entry_id,release_seq)', coalesce(CAST(x.entry_id AS VARCHAR), 'null') || ',' || coalesce(CAST(x.release_seq AS VARCHAR), 'null'), count(*)
FROM downloads x WHERE x.entry_id IS NOT NULL AND x.release_seq IS NOT NULL AND NOT EXISTS (SELECT 1 FROM releases y WHERE y.entry_id = x.entry_id AND y.release_seq = x.release_seq)
GROUP BY x.entry_id, x.release_seq
