, versions AS (
    SELECT DISTINCT ON (response_id, ingested_at) *,
           dense_rank() OVER (PARTITION BY response_id ORDER BY ingested_at) AS version
    FROM ballots
),
version_cells AS (
    SELECT response_id, version, unnest([pick_1, pick_2, pick_3, pick_4, pick_5, pick_6, pick_7, pick_8,
                                         pick_9, pick_10, pick_11, pick_12, pick_13, pick_14, pick_15]) AS pick,
           unnest(range(1, 16)) AS slot
    FROM versions
),
version_picks AS (
    SELECT response_id, version, entry, position, row_number() OVER (PARTITION BY response_id, version, entry ORDER BY position) AS occurrence
    FROM (SELECT response_id, version, lower(trim(pick, ' ')) AS entry, row_number() OVER (PARTITION BY response_id, version ORDER BY slot) AS position
          FROM version_cells WHERE pick IS NOT NULL)
),
compared AS (
    SELECT coalesce(a.response_id, b.response_id) AS response_id, coalesce(a.version, b.version + 1) AS version,
           coalesce(a.entry, b.entry) AS entry, coalesce(a.occurrence, b.occurrence) AS occurrence,
           b.position AS position_before, a.position AS position_after
    FROM version_picks a FULL JOIN version_picks b
      ON a.response_id = b.response_id AND a.version = b.version + 1 AND a.entry = b.entry AND a.occurrence = b.occurrence
)
SELECT response_id, v.ingested_at AS edited_at, entry, occurrence,
       CASE WHEN position_before IS NULL THEN 'added' WHEN position_after IS NULL THEN 'dropped' ELSE 'moved' END AS change,
       position_before, position_after
FROM compared JOIN versions v USING (response_id, version)
WHERE version > 1 AND position_before IS DISTINCT FROM position_after
