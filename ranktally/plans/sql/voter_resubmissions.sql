SELECT username, count(*)::BIGINT AS ballots, min(datetime) AS first_submitted, max(datetime) AS last_submitted
FROM dated WHERE username IS NOT NULL GROUP BY username HAVING count(*) >= 2
