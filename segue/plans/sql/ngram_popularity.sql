-- Occurrences of every track bigram over the corpus.
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
u AS (SELECT pid, list_transform(tracks, lambda x: coalesce(x.track_uri, '')) AS uris FROM corpus WHERE len(tracks) >= 2),
starts AS (SELECT pid, uris, unnest(range(0, len(uris) - 1)) AS i FROM u)
SELECT uris[i + 1] || ' ' || uris[i + 2] AS ngram, CAST(count(*) AS BIGINT) AS occurrences FROM starts GROUP BY 1
