-- Queries per kind with distinct seeds, seeds in the track vocabulary and hold-outs.
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
entries AS (SELECT pid, unnest(tracks).track_uri AS term FROM corpus),
stats AS (SELECT term, count(DISTINCT pid) AS df FROM entries
          WHERE NOT regexp_full_match(coalesce(term, ''), '[ \t\n\v\f\r]*') GROUP BY term),
vocab AS (SELECT term FROM stats WHERE df >= 2),
q AS (SELECT *, coalesce(len(tracks), 0) AS n, list_transform(coalesce(tracks, []), lambda t: t.pos) AS p FROM challenge_set),
kinds AS (SELECT pid, num_samples, num_holdouts,
                 (name IS NOT NULL AND NOT regexp_full_match(name, '[ \t\n\v\f\r]*')) AS has_title,
                 (n > 0 AND p IS DISTINCT FROM CAST(range(0, n) AS BIGINT[])) AS random_order FROM q),
seeds AS (SELECT pid, u FROM (SELECT pid, unnest(tracks).track_uri AS u FROM challenge_set)
          WHERE NOT regexp_full_match(coalesce(u, ''), '[ \t\n\v\f\r]*')),
per AS (SELECT s.pid, count(*) AS entries, count(*) FILTER (WHERE v.term IS NOT NULL) AS hits, count(DISTINCT s.u) AS d
        FROM seeds s LEFT JOIN vocab v ON v.term = s.u GROUP BY s.pid)
SELECT k.num_samples, k.has_title, k.random_order, CAST(count(*) AS BIGINT) AS queries,
       avg(CAST(coalesce(per.d, 0) AS DOUBLE)) AS mean_distinct_seeds,
       CASE WHEN sum(per.entries) > 0 THEN CAST(sum(per.hits) AS DOUBLE) / sum(per.entries) END AS seeds_in_vocab,
       avg(CAST(k.num_holdouts AS DOUBLE)) AS mean_holdouts
FROM kinds k LEFT JOIN per ON per.pid = k.pid GROUP BY k.num_samples, k.has_title, k.random_order
