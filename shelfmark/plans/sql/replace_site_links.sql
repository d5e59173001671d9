-- All web links of the catalogue, with those of the partner site taken from its productions.
SELECT DISTINCT entry_id, w.website_id AS website_id, w.link AS link FROM (SELECT entry_id, unnest(webrefs) AS w FROM entry_details)
WHERE w.link IS NOT NULL AND w.website_id IS DISTINCT FROM 48
UNION ALL
SELECT DISTINCT e.id, 48, 'https://demos.example.org/productions/' || record_id || '/'
FROM (SELECT record_id, unnest(production.links) AS l FROM partner_feed WHERE kind = 'production') p
JOIN entries e ON CAST(e.id AS VARCHAR) = trim(p.l.parameter, ' ') WHERE p.l.link_class = 'Catalogue'
