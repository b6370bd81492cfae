SELECT username, coalesce(avg(edgyness), 0) AS edgelord_score, coalesce(sum(pop_score), 0) AS oracle_score,
       coalesce(sum(rarity), 0) AS total_loot, coalesce(avg(rarity), 0) AS avg_loot
FROM entries_final GROUP BY username ORDER BY edgelord_score DESC
