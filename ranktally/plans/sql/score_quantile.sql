SELECT count(total_score)::BIGINT AS n, quantile_cont(total_score, 0.666) AS q FROM entries_matched
