-- Downloads without a known extension, and links that don't begin like their site's.
SELECT DISTINCT 'unknown_extension' AS finding, entry_id, CAST(NULL AS BIGINT) AS website_id, file_link AS link FROM downloads
WHERE entry_id IN (SELECT id FROM entries)
  AND NOT regexp_matches(file_link, '(\.scr|\.pdf|\.txt|\.png|\.jpg|\.zip|_SourceCode\.tar\.bz2)\z')
  AND NOT regexp_matches(file_link, '\A(http|/pub/|/nvg/)')
UNION ALL
SELECT DISTINCT 'wrong_site', entry_id, w.website_id, w.link FROM (SELECT entry_id, unnest(webrefs) AS w FROM entry_details)
JOIN (VALUES (6, 'https://maps.example.org/'), (11, 'https://www.example.com/wiki/'),
             (48, 'https://demos.example.org/productions/'), (49, 'https://prods.example.net/prod?which=')) s(site, start)
  ON w.website_id = site
WHERE entry_id IN (SELECT id FROM entries) AND NOT starts_with(w.link, start)
