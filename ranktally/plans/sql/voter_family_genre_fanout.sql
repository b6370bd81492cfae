SELECT u.username, u.family, u.total_score, g.genre
FROM user_stats_by_family u LEFT JOIN genre_families g ON u.family = g.family
