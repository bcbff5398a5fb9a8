-- Held-out tracks: distinct tracks after the first five distinct ones.
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
entries AS (SELECT pid, unnest(tracks).track_uri AS u, generate_subscripts(tracks, 1) AS i FROM corpus),
firsts AS (SELECT pid, u, min(i) AS f FROM entries WHERE NOT regexp_full_match(coalesce(u, ''), '[ \t\n\v\f\r]*') GROUP BY pid, u),
numbered AS (SELECT pid, u, row_number() OVER (PARTITION BY pid ORDER BY f) AS r, count(*) OVER (PARTITION BY pid) AS d
             FROM firsts)
SELECT pid, u AS track_uri FROM numbered WHERE d > 5 AND r > 5
