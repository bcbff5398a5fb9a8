-- Dense 0-based ids of distinct track, album and artist URIs, by URI order.
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
entries AS (SELECT unnest(tracks) AS t FROM corpus),
uris AS (
    SELECT 'track' AS kind, t.track_uri AS uri FROM entries UNION
    SELECT 'album', t.album_uri FROM entries UNION
    SELECT 'artist', t.artist_uri FROM entries)
SELECT kind, uri, CAST(row_number() OVER (PARTITION BY kind ORDER BY uri) - 1 AS BIGINT) AS id
FROM uris WHERE NOT regexp_full_match(coalesce(uri, ''), '[ \t\n\v\f\r]*')
