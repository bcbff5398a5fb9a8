-- Headline corpus figures.
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
entries AS (SELECT pid, unnest(tracks) AS t FROM corpus),
blankfree AS (
    SELECT CASE WHEN NOT regexp_full_match(coalesce(t.track_uri, ''), '[ \t\n\v\f\r]*') THEN t.track_uri END AS tu,
           CASE WHEN NOT regexp_full_match(coalesce(t.artist_uri, ''), '[ \t\n\v\f\r]*') THEN t.artist_uri END AS au,
           CASE WHEN NOT regexp_full_match(coalesce(t.album_uri, ''), '[ \t\n\v\f\r]*') THEN t.album_uri END AS lu
    FROM entries)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM corpus) AS playlists,
       (SELECT CAST(coalesce(sum(coalesce(len(tracks), 0)), 0) AS BIGINT) FROM corpus) AS entries,
       CAST(count(DISTINCT tu) AS BIGINT) AS tracks, CAST(count(DISTINCT au) AS BIGINT) AS artists,
       CAST(count(DISTINCT lu) AS BIGINT) AS albums,
       (SELECT CAST(coalesce(sum(coalesce(len(tracks), 0)), 0) AS DOUBLE) / count(*) FROM corpus) AS mean_length
FROM blankfree
