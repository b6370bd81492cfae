, voters AS (
    SELECT username, arg_min(family, (-round(total_score, 6), family)) AS family FROM user_stats_by_family GROUP BY username
), listed AS (
    SELECT DISTINCT m.username, a.family, a.album
    FROM (SELECT username, lower(trim(unnest(picks), ' ')) AS entry FROM member_lists WHERE username IS NOT NULL) m
    JOIN albums_list_dedup a USING (entry)
), members AS (
    SELECT username, arg_min(family, (-n, family)) AS family
    FROM (SELECT username, family, count(*) AS n FROM listed GROUP BY ALL) GROUP BY username
), weights AS (
    SELECT family, CASE WHEN (SELECT count(*) FROM members) = 0 THEN 1e0
                        ELSE ((SELECT count(*) FROM members m WHERE m.family = v.family)::DOUBLE / (SELECT count(*) FROM members))
                             / (count(*)::DOUBLE / (SELECT count(*) FROM voters)) END AS weight
    FROM voters v GROUP BY family
), weighed AS (
    SELECT e.album, e.family, e.genre, e.origin, round(sum(e.score * w.weight), 6) AS weighted_score
    FROM entries_full e JOIN voters v USING (username) JOIN weights w ON w.family = v.family GROUP BY ALL
)
SELECT album, family, genre, origin, total_score, rank, weighted_score, dense_rank() OVER (ORDER BY weighted_score DESC) AS weighted_rank
FROM album_stats_final JOIN weighed USING (album, family, genre, origin)
