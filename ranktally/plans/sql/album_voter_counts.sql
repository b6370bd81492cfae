SELECT s.album, s.family, s.genre, s.origin, s.nb_votes, count(DISTINCT e.username)::BIGINT AS voters,
       count(DISTINCT e.response_id)::BIGINT AS ballots
FROM album_stats_final s JOIN entries_full e
  ON e.album = s.album AND e.family = s.family AND e.genre = s.genre AND e.origin = s.origin
GROUP BY s.album, s.family, s.genre, s.origin, s.nb_votes
