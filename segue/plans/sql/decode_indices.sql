-- Track labels by frequency (ties by label), 0-based index.
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
entries AS (SELECT unnest(tracks).track_uri AS u FROM corpus),
counts AS (SELECT u, count(*) AS n FROM entries WHERE NOT regexp_full_match(coalesce(u, ''), '[ \t\n\v\f\r]*') GROUP BY u)
SELECT CAST(row_number() OVER (ORDER BY n DESC, u) - 1 AS BIGINT) AS index, u AS label, CAST(n AS BIGINT) AS entries
FROM counts
