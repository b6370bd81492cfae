SELECT username, family, coalesce(sum(position), 0)::BIGINT AS position, coalesce(sum(score), 0e0) AS score,
       coalesce(sum(top_size), 0)::BIGINT AS top_size, coalesce(sum(total_score), 0e0) AS total_score,
       coalesce(sum(nb_votes), 0)::BIGINT AS nb_votes, coalesce(sum(rarity), 0e0) AS rarity,
       coalesce(sum(pop_score), 0e0) AS pop_score, coalesce(sum(edgyness), 0e0) AS edgyness,
       coalesce(sum(score_weight), 0e0) AS score_weight
FROM entries_final WHERE family IS NOT NULL GROUP BY username, family
