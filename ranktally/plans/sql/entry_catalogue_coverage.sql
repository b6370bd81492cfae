SELECT coalesce(v.entry, c.entry) AS entry, coalesce(v.votes, 0)::BIGINT AS votes,
       coalesce(c.catalogue_rows, 0)::BIGINT AS catalogue_rows
FROM (SELECT entry, count(*) AS votes FROM user_entries GROUP BY entry) v
FULL OUTER JOIN (SELECT entry, count(*) AS catalogue_rows FROM album_catalogue GROUP BY entry) c
  ON v.entry = c.entry
