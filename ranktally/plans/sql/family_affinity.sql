SELECT voter_family, album_family, votes, 100e0 * votes / sum(votes) OVER (PARTITION BY voter_family) AS share
FROM (
    SELECT s.voter_family, e.family AS album_family, count(*)::BIGINT AS votes
    FROM entries_final e
    JOIN (SELECT username, arg_max(family, (weight, -ascii(family), family)) AS voter_family
          FROM user_stats_by_family GROUP BY username) s USING (username)
    WHERE e.family IS NOT NULL
    GROUP BY s.voter_family, e.family)
