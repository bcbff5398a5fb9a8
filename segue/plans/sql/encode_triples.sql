-- Corpus entries as integer track, album and artist ids.
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
entries AS (SELECT pid, unnest(tracks) AS t, generate_subscripts(tracks, 1) AS i FROM corpus),
uris AS (
    SELECT 'track' AS kind, t.track_uri AS uri FROM entries UNION
    SELECT 'album', t.album_uri FROM entries UNION
    SELECT 'artist', t.artist_uri FROM entries),
ids AS (SELECT kind, uri, row_number() OVER (PARTITION BY kind ORDER BY uri) - 1 AS id FROM uris
        WHERE NOT regexp_full_match(coalesce(uri, ''), '[ \t\n\v\f\r]*'))
SELECT e.pid, CAST(e.i - 1 AS INTEGER) AS pos, CAST(a.id AS BIGINT) AS tid, CAST(b.id AS BIGINT) AS alid,
       CAST(c.id AS BIGINT) AS arid
FROM entries e
JOIN ids a ON a.kind = 'track' AND a.uri = e.t.track_uri
JOIN ids b ON b.kind = 'album' AND b.uri = e.t.album_uri
JOIN ids c ON c.kind = 'artist' AND c.uri = e.t.artist_uri
