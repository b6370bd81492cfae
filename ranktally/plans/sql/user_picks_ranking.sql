SELECT response_id, username, position,
       CASE WHEN rarity IS NOT NULL THEN dense_rank() OVER (ORDER BY rarity_key ASC NULLS LAST) END AS rarity_rank
FROM entries_final
