-- Tags and containers that hold the same entries, each the same number of times.
WITH members AS (
  SELECT 'tag' AS kind, id AS group_id, m.entry_id FROM (SELECT id, unnest(members) AS m FROM tags)
  UNION ALL
  SELECT 'container', container_id, entry_id FROM contents
), lists AS (
  SELECT kind, group_id, list(entry_id ORDER BY entry_id) AS held
  FROM members WHERE entry_id IS NOT NULL AND group_id IS NOT NULL GROUP BY kind, group_id
), counted AS (
  SELECT kind, group_id, min(group_id) OVER w AS set_id, count(*) OVER w AS group_count,
         CAST(len(held) AS BIGINT) AS member_count
  FROM lists WINDOW w AS (PARTITION BY kind, held)
)
SELECT * FROM counted WHERE group_count > 1
