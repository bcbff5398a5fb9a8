-- Track popularity of the corpus after every delivery is merged in.
WITH parsed AS (
    SELECT file, line_no, text, is_object, CASE WHEN is_object THEN text ELSE '{}' END AS j
    FROM (SELECT *, coalesce(json_valid(text), false)
                    AND json_type(CASE WHEN coalesce(json_valid(text), false) THEN text ELSE '0' END) = 'OBJECT' AS is_object
          FROM slice_lines)),
classified AS (
    SELECT file, line_no, text,
        CASE WHEN NOT is_object THEN 'not_json'
             WHEN coalesce(json_type(j, '$.pid'), 'NULL') = 'NULL' THEN 'missing_pid'
             WHEN json_type(j, '$.pid') NOT IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.pid') = 'UBIGINT' AND TRY_CAST(json_extract_string(j, '$.pid') AS BIGINT) IS NULL) THEN 'bad_type'
             WHEN NOT (coalesce(json_type(j, '$.modified_at'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT') AND coalesce(json_type(j, '$.num_tracks'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT') AND coalesce(json_type(j, '$.num_albums'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT') AND coalesce(json_type(j, '$.num_artists'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT') AND coalesce(json_type(j, '$.num_followers'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT') AND coalesce(json_type(j, '$.num_edits'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT') AND coalesce(json_type(j, '$.duration_ms'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT') AND coalesce(json_type(j, '$.name'), 'NULL') IN ('NULL', 'VARCHAR') AND coalesce(json_type(j, '$.collaborative'), 'NULL') IN ('NULL', 'VARCHAR') AND coalesce(json_type(j, '$.description'), 'NULL') IN ('NULL', 'VARCHAR')) THEN 'bad_type'
             WHEN (json_type(j, '$.modified_at') = 'UBIGINT' AND TRY_CAST(json_extract_string(j, '$.modified_at') AS BIGINT) IS NULL) OR (json_type(j, '$.num_tracks') = 'UBIGINT' AND TRY_CAST(json_extract_string(j, '$.num_tracks') AS BIGINT) IS NULL) OR (json_type(j, '$.num_albums') = 'UBIGINT' AND TRY_CAST(json_extract_string(j, '$.num_albums') AS BIGINT) IS NULL) OR (json_type(j, '$.num_artists') = 'UBIGINT' AND TRY_CAST(json_extract_string(j, '$.num_artists') AS BIGINT) IS NULL) OR (json_type(j, '$.num_followers') = 'UBIGINT' AND TRY_CAST(json_extract_string(j, '$.num_followers') AS BIGINT) IS NULL) OR (json_type(j, '$.num_edits') = 'UBIGINT' AND TRY_CAST(json_extract_string(j, '$.num_edits') AS BIGINT) IS NULL) OR (json_type(j, '$.duration_ms') = 'UBIGINT' AND TRY_CAST(json_extract_string(j, '$.duration_ms') AS BIGINT) IS NULL) THEN 'bad_type'
             WHEN coalesce(json_type(j, '$.tracks'), 'NULL') NOT IN ('NULL', 'ARRAY') THEN 'bad_type'
             WHEN json_type(j, '$.tracks') = 'ARRAY' AND NOT coalesce(
                  list_bool_and(list_transform(json_type(j, '$.tracks[*]'), lambda t: t = 'OBJECT')) AND list_bool_and(list_transform(json_type(j, '$.tracks[*].pos'), lambda t: coalesce(t, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT'))) AND list_bool_and(list_transform(json_type(j, '$.tracks[*].duration_ms'), lambda t: coalesce(t, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT'))) AND list_bool_and(list_transform(json_type(j, '$.tracks[*].track_uri'), lambda t: coalesce(t, 'NULL') IN ('NULL', 'VARCHAR'))) AND list_bool_and(list_transform(json_type(j, '$.tracks[*].track_name'), lambda t: coalesce(t, 'NULL') IN ('NULL', 'VARCHAR'))) AND list_bool_and(list_transform(json_type(j, '$.tracks[*].artist_uri'), lambda t: coalesce(t, 'NULL') IN ('NULL', 'VARCHAR'))) AND list_bool_and(list_transform(json_type(j, '$.tracks[*].artist_name'), lambda t: coalesce(t, 'NULL') IN ('NULL', 'VARCHAR'))) AND list_bool_and(list_transform(json_type(j, '$.tracks[*].album_uri'), lambda t: coalesce(t, 'NULL') IN ('NULL', 'VARCHAR'))) AND list_bool_and(list_transform(json_type(j, '$.tracks[*].album_name'), lambda t: coalesce(t, 'NULL') IN ('NULL', 'VARCHAR'))),
                  true) THEN 'bad_type'
        END AS reason
    FROM parsed),
decoded AS (
    SELECT file, line_no, json_transform(text, '{"pid":"BIGINT","name":"VARCHAR","collaborative":"VARCHAR","modified_at":"BIGINT","num_tracks":"BIGINT","num_albums":"BIGINT","num_artists":"BIGINT","num_followers":"BIGINT","num_edits":"BIGINT","duration_ms":"BIGINT","description":"VARCHAR","tracks":[{"pos":"BIGINT","track_uri":"VARCHAR","track_name":"VARCHAR","artist_uri":"VARCHAR","artist_name":"VARCHAR","album_uri":"VARCHAR","album_name":"VARCHAR","duration_ms":"BIGINT"}]}') AS p FROM classified WHERE reason IS NULL),
firsts AS (
    SELECT p, file, line_no FROM decoded
    QUALIFY row_number() OVER (PARTITION BY p ORDER BY file, line_no) = 1),
candidates AS (
    SELECT pid, name, collaborative, modified_at, num_tracks, num_albums, num_artists, num_followers, num_edits, duration_ms, description, tracks, slice, 0 AS src, CAST(NULL AS VARCHAR) AS f, CAST(NULL AS INTEGER) AS l FROM playlists
    UNION ALL
    SELECT p.pid, p.name, p.collaborative, p.modified_at, p.num_tracks, p.num_albums, p.num_artists, p.num_followers,
           p.num_edits, p.duration_ms, p.description, p.tracks, file, 1, file, line_no FROM firsts),
merged AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC, src, f NULLS FIRST, l NULLS FIRST) = 1),
e AS (SELECT pid, unnest(tracks).track_uri AS u FROM merged)
SELECT u AS track_uri, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT pid) AS BIGINT) AS playlists
FROM e WHERE NOT regexp_full_match(coalesce(u, ''), '[ \t\n\v\f\r]*') GROUP BY u
