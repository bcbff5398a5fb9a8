-- The ten tracks nearest to each track by the playlists that hold them (Jaccard distance).
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
entries AS (SELECT pid, unnest(tracks).track_uri AS u FROM corpus),
held AS (SELECT DISTINCT pid, u FROM entries WHERE NOT regexp_full_match(coalesce(u, ''), '[ \t\n\v\f\r]*')),
members AS (SELECT pid, u, count(*) OVER (PARTITION BY u) AS df FROM held QUALIFY df >= 2),
pairs AS (
    SELECT a.u AS track_uri, b.u AS similar_uri, count(*) AS shared, 1.0 - count(*)::DOUBLE / (a.df + b.df - count(*))::DOUBLE AS distance
    FROM members a JOIN members b ON a.pid = b.pid AND a.u <> b.u GROUP BY a.u, b.u, a.df, b.df)
SELECT track_uri, CAST(row_number() OVER (PARTITION BY track_uri ORDER BY distance, similar_uri) AS INT) AS rank,
       similar_uri, CAST(shared AS BIGINT) AS shared, distance
FROM pairs QUALIFY rank <= 10
