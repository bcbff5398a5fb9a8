-- Least-squares line of log10(occurrences) on log10(rank), per kind and number of top ranks (0: all).
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
entries AS (SELECT unnest(tracks) AS t FROM corpus),
u AS (SELECT list_transform(tracks, lambda x: coalesce(x.track_uri, '')) AS uris FROM corpus WHERE len(tracks) >= 2),
starts AS (SELECT uris, unnest(range(0, len(uris) - 1)) AS i FROM u),
items AS (
    SELECT 'track' AS kind, t.track_uri AS item FROM entries
    UNION ALL SELECT 'album', t.album_uri FROM entries
    UNION ALL SELECT 'artist', t.artist_uri FROM entries),
counts AS (
    SELECT kind, item, count(*) AS occ FROM items
    WHERE NOT regexp_full_match(coalesce(item, ''), '[ \t\n\v\f\r]*') GROUP BY kind, item
    UNION ALL SELECT 'bigram', uris[i + 1] || ' ' || uris[i + 2], count(*) FROM starts GROUP BY 2),
ranked AS (
    SELECT kind, log10(occ) AS y, row_number() OVER (PARTITION BY kind ORDER BY occ DESC) AS rank FROM counts),
asked AS (
    SELECT kind, top FROM (VALUES ('track'), ('album'), ('artist'), ('bigram')) k(kind), (VALUES (100), (1000), (10000), (0)) t(top)),
fits AS (
    SELECT kind, top, count(y) AS n, min(y) = max(y) AS level, regr_slope(y, log10(rank)) AS slope,
           regr_intercept(y, log10(rank)) AS intercept, regr_r2(y, log10(rank)) AS r2
    FROM asked LEFT JOIN ranked USING (kind)
    WHERE rank IS NULL OR top = 0 OR rank <= top GROUP BY kind, top)
SELECT kind, top, CAST(n AS BIGINT) AS items,
       CASE WHEN n >= 2 THEN CASE WHEN level THEN 0 ELSE slope END END AS slope,
       CASE WHEN n >= 2 THEN intercept END AS intercept,
       CASE WHEN n >= 2 AND NOT level THEN r2 END AS r_squared
FROM fits
