-- Artist vocabulary: df >= 2, ranked by tf desc then term, tid 1-based.
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
entries AS (SELECT pid, unnest(tracks).artist_uri AS term FROM corpus),
stats AS (
    SELECT term, count(*) AS tf, count(DISTINCT pid) AS df FROM entries
    WHERE NOT regexp_full_match(coalesce(term, ''), '[ \t\n\v\f\r]*') GROUP BY term)
SELECT term, CAST(row_number() OVER (ORDER BY tf DESC, term) AS INTEGER) AS tid,
       CAST(tf AS BIGINT) AS tf, CAST(df AS BIGINT) AS df
FROM stats WHERE df >= 2
