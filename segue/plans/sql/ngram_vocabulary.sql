-- Bigrams in at least two playlists, ranked by occurrences then text.
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
u AS (SELECT pid, list_transform(tracks, lambda x: coalesce(x.track_uri, '')) AS uris FROM corpus WHERE len(tracks) >= 2),
starts AS (SELECT pid, uris, unnest(range(0, len(uris) - 1)) AS i FROM u),
g AS (SELECT pid, uris[i + 1] || ' ' || uris[i + 2] AS ngram FROM starts),
stats AS (SELECT ngram, count(*) AS tf, count(DISTINCT pid) AS df FROM g GROUP BY ngram)
SELECT ngram, CAST(row_number() OVER (ORDER BY tf DESC, ngram) AS INTEGER) AS tid, CAST(tf AS BIGINT) AS tf,
       CAST(df AS BIGINT) AS df
FROM stats WHERE df >= 2
