-- Ports for which the entry's list has another one that is alike.
WITH port AS (SELECT entry_id, p.platform_id, coalesce(p.title, '') AS title, p.link_system AS link, row_number() OVER () AS n
              FROM (SELECT entry_id, unnest(ports) AS p FROM entry_details))
SELECT entry_id, platform_id, title, count(*) AS ports FROM port a
WHERE entry_id IN (SELECT id FROM entries) AND EXISTS (
  SELECT 1 FROM port b WHERE b.entry_id = a.entry_id AND b.platform_id = a.platform_id AND b.title = a.title
    AND b.n <> a.n AND (a.link IS NULL OR b.link IS NULL OR a.link = b.link))
GROUP BY ALL
