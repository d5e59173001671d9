-- Download paths as URLs on the hosts serving the /pub/, /nvg/ and /cat/ trees.
SELECT id, file_link,
       CASE WHEN starts_with(file_link, 'http://') OR starts_with(file_link, 'https://') THEN file_link
            WHEN starts_with(file_link, '/pub/') THEN 'https://mirror.example.org/pub/' || ltrim(substr(file_link, 6), '/')
            WHEN starts_with(file_link, '/nvg/') THEN 'https://archive.example.org/nvg/' || ltrim(substr(file_link, 6), '/')
            WHEN starts_with(file_link, '/cat/') THEN 'https://files.example.org/cat/' || ltrim(substr(file_link, 6), '/')
       END AS url
FROM downloads
