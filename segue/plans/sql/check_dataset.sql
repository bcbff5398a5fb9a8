-- Integrity violations of the raw corpus, one row per rule.
WITH entries AS (SELECT unnest(tracks) AS t, generate_subscripts(tracks, 1) AS i FROM playlists),
rules AS (
    SELECT 'null_pid' AS rule, (SELECT count(*) FILTER (WHERE pid IS NULL) FROM playlists) AS v
    UNION ALL SELECT 'duplicate_pid', (SELECT count(*) - count(DISTINCT pid) FROM playlists)
    UNION ALL SELECT 'null_tracks', (SELECT count(*) FILTER (WHERE tracks IS NULL) FROM playlists)
    UNION ALL SELECT 'num_tracks_mismatch',
        (SELECT count(*) FILTER (WHERE num_tracks IS DISTINCT FROM coalesce(len(tracks), 0)) FROM playlists)
    UNION ALL SELECT 'blank_track_uri',
        (SELECT count(*) FILTER (WHERE regexp_full_match(coalesce(t.track_uri, ''), '[ \t\n\v\f\r]*')) FROM entries)
    UNION ALL SELECT 'bad_pos', (SELECT count(*) FILTER (WHERE t.pos IS DISTINCT FROM i - 1) FROM entries)
)
SELECT rule, CAST(coalesce(v, 0) AS BIGINT) AS violations FROM rules
