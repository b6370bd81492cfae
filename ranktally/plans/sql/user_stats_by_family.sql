SELECT * FROM user_stats_by_family
