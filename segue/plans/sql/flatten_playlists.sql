-- One row per corpus list entry, pos = place in the list.
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
entries AS (SELECT pid, unnest(tracks) AS t, generate_subscripts(tracks, 1) AS i FROM corpus)
SELECT pid, CAST(i - 1 AS INTEGER) AS pos, t.track_uri, t.track_name, t.artist_uri, t.artist_name,
       t.album_uri, t.album_name, t.duration_ms
FROM entries
