-- count / mean / sample stddev / min / max of numeric corpus columns.
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
c AS (SELECT *, coalesce(len(tracks), 0) AS list_length FROM corpus),
u AS (
    UNPIVOT (SELECT num_tracks, num_albums, num_artists, num_followers, num_edits, duration_ms, CAST(list_length AS BIGINT) AS list_length FROM c)
    ON num_tracks, num_albums, num_artists, num_followers, num_edits, duration_ms, list_length INTO NAME col VALUE v),
cols AS (SELECT * FROM (VALUES ('num_tracks'), ('num_albums'), ('num_artists'), ('num_followers'), ('num_edits'), ('duration_ms'), ('list_length')) t(col))
SELECT cols.col AS "column", CAST(count(v) AS BIGINT) AS count, avg(CAST(v AS DOUBLE)) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(CAST(v AS DOUBLE)) END AS stddev,
       CAST(min(v) AS DOUBLE) AS min, CAST(max(v) AS DOUBLE) AS max
FROM cols LEFT JOIN u ON u.col = cols.col GROUP BY cols.col
