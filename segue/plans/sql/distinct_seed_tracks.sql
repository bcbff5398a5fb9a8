-- Distinct non-blank seed tracks per query with their copy counts.
WITH s AS (SELECT pid, unnest(tracks).track_uri AS u FROM challenge_set)
SELECT pid, u AS track_uri, CAST(count(*) AS BIGINT) AS copies FROM s
WHERE NOT regexp_full_match(coalesce(u, ''), '[ \t\n\v\f\r]*')
GROUP BY pid, u
