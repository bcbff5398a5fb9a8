-- Rank-frequency curve of track popularity with base-10 logs.
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
entries AS (SELECT unnest(tracks).track_uri AS u FROM corpus),
counts AS (SELECT u, count(*) AS occ FROM entries WHERE NOT regexp_full_match(coalesce(u, ''), '[ \t\n\v\f\r]*') GROUP BY u),
ranked AS (SELECT row_number() OVER (ORDER BY occ DESC, u) AS rank, u, occ FROM counts)
SELECT CAST(rank AS BIGINT) AS rank, u AS track_uri, CAST(occ AS BIGINT) AS occurrences,
       log10(rank) AS log_rank, log10(occ) AS log_count
FROM ranked
