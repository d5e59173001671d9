-- The ids that a first run gives to parties that no tag is named after.
WITH tied AS (SELECT DISTINCT p.production FROM (SELECT entry_id, unnest(webrefs) AS w FROM entry_details) d
              JOIN partner_feed p ON p.kind = 'production' AND d.w.website_id = 48
                AND rtrim(d.w.link, '/') = 'https://demos.example.org/productions/' || p.record_id
                AND d.w.link IN ('https://demos.example.org/productions/' || p.record_id,
                                 'https://demos.example.org/productions/' || p.record_id || '/')
              WHERE d.entry_id IN (SELECT id FROM entries)),
party AS (SELECT DISTINCT rtrim(p.party_name, ' ') AS party_name FROM (SELECT unnest(production.parties) AS p FROM tied)),
site AS (SELECT rtrim(p.party_name, ' ') AS party_name, min(nullif(p.party_website, '')) AS link
         FROM (SELECT unnest(production.parties) AS p FROM partner_feed WHERE kind = 'production') GROUP BY 1)
SELECT party_name, coalesce((SELECT max(id) FROM tags), 0) + row_number() OVER (ORDER BY party_name) AS tag_id, link
FROM party JOIN site USING (party_name) WHERE party_name NOT IN (SELECT rtrim(name, ' ') FROM tags)
