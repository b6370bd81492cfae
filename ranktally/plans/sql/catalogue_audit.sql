, at_fault AS (
    SELECT 'no_genre' AS fault, album AS subject, entry, row_id FROM album_catalogue WHERE genre IS NULL
    UNION ALL SELECT 'no_origin', album, entry, row_id FROM album_catalogue WHERE origin IS NULL
    UNION ALL SELECT 'unknown_genre', album, entry, row_id FROM album_catalogue
              WHERE genre IS NOT NULL AND genre NOT IN (SELECT genre FROM genre_families)
    UNION ALL SELECT 'unreachable', album, entry, row_id FROM album_catalogue
              WHERE entry IS NULL OR entry <> lower(trim(entry, ' '))
    UNION ALL SELECT 'split_album', album, entry, row_id FROM album_catalogue WHERE album IN (
              SELECT album FROM (SELECT DISTINCT album, genre, origin FROM album_catalogue) GROUP BY album HAVING count(*) > 1)
    UNION ALL SELECT 'shared_spelling', entry, entry, row_id FROM album_catalogue WHERE entry IN (
              SELECT entry FROM album_catalogue GROUP BY entry HAVING count(DISTINCT album) > 1)
    UNION ALL SELECT 'double_genre', g.genre, entry, row_id
              FROM (SELECT genre FROM genre_families GROUP BY genre HAVING count(DISTINCT family) > 1) g
              LEFT JOIN album_catalogue c ON g.genre = c.genre
)
SELECT fault, subject, count(row_id) AS catalogue_rows,
       coalesce((SELECT count(*) FROM user_entries u
                 WHERE u.entry IN (SELECT a.entry FROM at_fault a WHERE a.fault = f.fault AND a.subject = f.subject)), 0) AS votes
FROM at_fault f GROUP BY fault, subject
