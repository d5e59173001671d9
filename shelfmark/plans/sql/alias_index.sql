WITH numerals(letters, digits) AS (
    VALUES ('II', '2'), ('III', '3'), ('IV', '4'), ('V', '5'), ('VI', '6'), ('VII', '7'), ('VIII', '8')),
aliases AS (SELECT DISTINCT coalesce(entry_id, container_id) AS entry_id, alias AS title FROM contents WHERE alias IS NOT NULL),
spellings AS (
    SELECT entry_id, title, title AS text FROM aliases
    UNION ALL SELECT entry_id, title, replace(title, ' ' || letters, ' ' || digits) FROM aliases, numerals
    WHERE regexp_matches(title, ' ' || letters || '([ ,:+]|$)')),
keyed AS (
    SELECT DISTINCT entry_id, title, regexp_replace(replace(regexp_replace(lower(text), '[ \-.,"''/:!]', '', 'g'), '[sam]', ''),
        '[\[\]]', '', 'g') AS key FROM spellings)
SELECT entry_id, title, list(key ORDER BY key) AS search_keys,
    CASE WHEN starts_with(title, 'The ') THEN trim(title[5:] || ', The ') WHEN starts_with(title, 'An ') THEN trim(title[4:] || ', An ')
        WHEN starts_with(title, 'A ') THEN trim(title[3:] || ', A ') ELSE title END AS library_title
FROM keyed GROUP BY entry_id, title
