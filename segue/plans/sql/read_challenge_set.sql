-- Query playlists checked against their declared counts and seed positions.
WITH q AS (
    SELECT *, coalesce(len(tracks), 0) AS n, list_transform(coalesce(tracks, []), lambda t: t.pos) AS p FROM challenge_set)
SELECT pid, name, num_samples, num_holdouts, num_tracks, CAST(n AS INTEGER) AS n_seeds,
       (name IS NOT NULL AND NOT regexp_full_match(name, '[ \t\n\v\f\r]*')) AS has_title,
       (n > 0 AND p IS DISTINCT FROM CAST(range(0, n) AS BIGINT[])) AS random_order,
       coalesce(num_tracks = num_samples + num_holdouts AND n = num_samples
                AND (n <= 1 OR list_bool_and(list_transform(range(1, n), lambda i: p[i + 1] > p[i])))
                AND coalesce(list_bool_and(list_transform(p, lambda x: x < num_tracks)), true), false) AS valid
FROM q
