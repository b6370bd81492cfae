SELECT 'genre' AS kind, genre AS category, total_score, nb_votes, vote_weight FROM genre_stats
UNION ALL SELECT 'family', family, total_score, nb_votes, vote_weight FROM family_stats
UNION ALL SELECT 'origin', origin, total_score, nb_votes, vote_weight FROM country_stats
