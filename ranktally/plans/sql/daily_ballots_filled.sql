SELECT d.day::DATE AS day, coalesce(c.n, 0)::BIGINT AS ballots,
       sum(coalesce(c.n, 0)) OVER (ORDER BY d.day)::BIGINT AS cumulative_ballots
FROM (SELECT unnest(generate_series(min(datetime)::DATE, max(datetime)::DATE, INTERVAL 1 DAY)) AS day FROM dated) d
LEFT JOIN (SELECT datetime::DATE AS day, count(*) AS n FROM dated WHERE datetime IS NOT NULL GROUP BY 1) c
  ON d.day::DATE = c.day
