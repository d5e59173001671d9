WITH category AS (SELECT member.entry_id, member.category FROM (SELECT unnest(members) AS member FROM tags))
SELECT 'not_a_tool' AS problem, id AS entry_id FROM entries
WHERE genretype_id NOT BETWEEN 40 AND 59 AND id IN (SELECT original_id FROM relations WHERE relationtype_id = 'a')
UNION SELECT 'editor_not_utility', id FROM entries
WHERE genretype_id NOT BETWEEN 50 AND 59 AND id IN (SELECT entry_id FROM relations WHERE relationtype_id = 'e')
UNION SELECT 'unmarked_demo', id FROM entries WHERE genretype_id NOT BETWEEN 70 AND 79 AND id IN (
    SELECT entry_id FROM downloads WHERE file_link ILIKE '%(demo%' AND is_demo = 0 AND filetype_id BETWEEN 8 AND 11)
UNION SELECT 'low_timex_id', id FROM entries WHERE machinetype_id BETWEEN 30 AND 32 AND id < 1000000
UNION SELECT 'not_timex', id FROM entries
WHERE id BETWEEN 4000000 AND 4999999 AND coalesce(machinetype_id, 0) NOT BETWEEN 30 AND 32
UNION SELECT 'wrong_emulation', e.id FROM relations r JOIN entries e ON e.id = r.entry_id JOIN entries o ON o.id = r.original_id
WHERE r.relationtype_id = 'z' AND (coalesce(e.machinetype_id, 0) NOT IN (3, 4, 8, 9) OR coalesce(o.machinetype_id, 0) NOT BETWEEN 18 AND 24)
UNION SELECT 'intro_type', id FROM entries WHERE genretype_id BETWEEN 70 AND 79 AND genretype_id NOT IN (74, 75) AND id IN (
    SELECT entry_id FROM category WHERE contains(category, 'Intro') AND NOT contains(category, 'Intro/Demo'))
