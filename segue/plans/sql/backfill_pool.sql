-- The 600 most popular vocabulary tracks that are a seed of no query.
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
entries AS (SELECT pid, unnest(tracks).track_uri AS term FROM corpus),
stats AS (
    SELECT term, count(*) AS tf, count(DISTINCT pid) AS df FROM entries
    WHERE NOT regexp_full_match(coalesce(term, ''), '[ \t\n\v\f\r]*') GROUP BY term),
vocab AS (SELECT term, row_number() OVER (ORDER BY tf DESC, term) AS tid FROM stats WHERE df >= 2),
seeds AS (SELECT DISTINCT unnest(tracks).track_uri AS term FROM challenge_set),
free AS (SELECT * FROM vocab WHERE term NOT IN (SELECT term FROM seeds WHERE term IS NOT NULL))
SELECT CAST(row_number() OVER (ORDER BY tid) AS INTEGER) AS position, term AS track_uri, CAST(tid AS INTEGER) AS tid
FROM free ORDER BY tid LIMIT 600
