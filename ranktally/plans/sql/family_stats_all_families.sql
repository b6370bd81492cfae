SELECT t.family, coalesce(f.total_score, 0e0) AS total_score, coalesce(f.nb_votes, 0)::BIGINT AS nb_votes,
       coalesce(f.vote_weight, 0e0) AS vote_weight
FROM (SELECT DISTINCT family FROM genre_families) t LEFT JOIN family_stats f ON t.family = f.family
