SELECT DISTINCT entry FROM user_entries
