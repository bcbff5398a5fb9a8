-- Occurrences and playlist counts per track URI (blank URIs skipped).
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
entries AS (SELECT pid, unnest(tracks).track_uri AS u FROM corpus)
SELECT u AS track_uri, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT pid) AS BIGINT) AS playlists
FROM entries
WHERE NOT regexp_full_match(coalesce(u, ''), '[ \t\n\v\f\r]*')
GROUP BY u
