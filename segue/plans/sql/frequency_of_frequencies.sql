-- Items occurring exactly r times, per kind.
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
entries AS (SELECT pid, unnest(tracks) AS t FROM corpus),
tracks AS (SELECT t.track_uri AS item FROM entries WHERE NOT regexp_full_match(coalesce(t.track_uri, ''), '[ \t\n\v\f\r]*')),
artists AS (SELECT t.artist_uri AS item FROM entries WHERE NOT regexp_full_match(coalesce(t.artist_uri, ''), '[ \t\n\v\f\r]*')),
u AS (SELECT pid, list_transform(tracks, lambda x: coalesce(x.track_uri, '')) AS uris FROM corpus WHERE len(tracks) >= 2),
starts AS (SELECT uris, unnest(range(0, len(uris) - 1)) AS i FROM u),
bigrams AS (SELECT uris[i + 1] || ' ' || uris[i + 2] AS item FROM starts),
counts AS (
    SELECT 'track' AS kind, item, count(*) AS occ FROM tracks GROUP BY item
    UNION ALL SELECT 'artist', item, count(*) FROM artists GROUP BY item
    UNION ALL SELECT 'bigram', item, count(*) FROM bigrams GROUP BY item)
SELECT kind, CAST(occ AS BIGINT) AS r, CAST(count(*) AS BIGINT) AS items FROM counts GROUP BY kind, occ
