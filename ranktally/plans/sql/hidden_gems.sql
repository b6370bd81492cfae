SELECT album AS title, genre AS style, family AS scene, origin AS country, total_score AS points,
       nb_votes AS votes, avg_score AS points_per_vote, best_position AS best_place
FROM album_stats_final, popularity
WHERE total_score < q AND total_score > 17.5e0 * nb_votes
