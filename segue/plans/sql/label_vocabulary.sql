-- Track vocabulary terms with each (track_name, artist_name) seen for them.
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
entries AS (SELECT pid, unnest(tracks) AS t FROM corpus),
stats AS (
    SELECT t.track_uri AS term, count(*) AS tf, count(DISTINCT pid) AS df FROM entries
    WHERE NOT regexp_full_match(coalesce(t.track_uri, ''), '[ \t\n\v\f\r]*') GROUP BY 1),
vocab AS (SELECT term, row_number() OVER (ORDER BY tf DESC, term) AS tid FROM stats WHERE df >= 2),
names AS (SELECT DISTINCT t.track_uri AS term, t.track_name, t.artist_name FROM entries)
SELECT CAST(v.tid AS INTEGER) AS tid, v.term, n.track_name, n.artist_name FROM vocab v JOIN names n ON n.term = v.term
