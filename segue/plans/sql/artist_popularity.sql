-- Occurrences, playlists and distinct non-blank tracks per artist URI.
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
entries AS (SELECT pid, unnest(tracks) AS t FROM corpus),
e AS (SELECT pid, t.artist_uri AS a, t.track_uri AS u FROM entries
      WHERE NOT regexp_full_match(coalesce(t.artist_uri, ''), '[ \t\n\v\f\r]*'))
SELECT a AS artist_uri, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT pid) AS BIGINT) AS playlists,
       CAST(count(DISTINCT CASE WHEN NOT regexp_full_match(coalesce(u, ''), '[ \t\n\v\f\r]*') THEN u END) AS BIGINT) AS tracks
FROM e GROUP BY a
