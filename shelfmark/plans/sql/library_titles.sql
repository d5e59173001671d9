-- Entry titles with the longest leading article ("The ", "An ", "A ", any case) moved to the end.
SELECT id, title,
       CASE WHEN lower(title) LIKE 'the %' THEN trim(substr(title, 5) || ', ' || left(title, 4), ' ')
            WHEN lower(title) LIKE 'an %' THEN trim(substr(title, 4) || ', ' || left(title, 3), ' ')
            WHEN lower(title) LIKE 'a %' THEN trim(substr(title, 3) || ', ' || left(title, 2), ' ')
            ELSE title END AS library_title
FROM entries
