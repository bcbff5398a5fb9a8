-- Null, empty and blank titles in corpus and query set.
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
titled AS (SELECT 'corpus' AS source, name FROM corpus UNION ALL SELECT 'query', name FROM challenge_set)
SELECT source, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_names,
       CAST(count(*) FILTER (WHERE name = '') AS BIGINT) AS empty_names,
       CAST(count(*) FILTER (WHERE name <> '' AND regexp_full_match(name, '[ \t\n\v\f\r]+')) AS BIGINT) AS blank_names,
       CAST(count(*) FILTER (WHERE name <> '' AND NOT regexp_full_match(name, '[ \t\n\v\f\r]+')) AS BIGINT) AS named
FROM titled GROUP BY source
