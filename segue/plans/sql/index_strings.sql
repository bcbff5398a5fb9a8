-- Query seeds mapped to the corpus label indices; unseen labels skipped.
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
entries AS (SELECT unnest(tracks).track_uri AS u FROM corpus),
counts AS (SELECT u, count(*) AS n FROM entries WHERE NOT regexp_full_match(coalesce(u, ''), '[ \t\n\v\f\r]*') GROUP BY u),
labels AS (SELECT u, row_number() OVER (ORDER BY n DESC, u) - 1 AS idx FROM counts),
seeds AS (SELECT pid, unnest(tracks) AS t FROM challenge_set)
SELECT s.pid, s.t.pos AS pos, s.t.track_uri AS track_uri, CAST(l.idx AS BIGINT) AS index
FROM seeds s JOIN labels l ON l.u = s.t.track_uri
