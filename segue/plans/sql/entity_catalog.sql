-- Distinct track and artist records with their names as stored.
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
entries AS (SELECT unnest(tracks) AS t FROM corpus)
SELECT DISTINCT 'track' AS kind, t.track_uri AS uri, t.track_name AS name, t.artist_name AS artist_name
FROM entries WHERE NOT regexp_full_match(coalesce(t.track_uri, ''), '[ \t\n\v\f\r]*')
UNION ALL
SELECT DISTINCT 'artist', t.artist_uri, t.artist_name, CAST(NULL AS VARCHAR)
FROM entries WHERE NOT regexp_full_match(coalesce(t.artist_uri, ''), '[ \t\n\v\f\r]*')
