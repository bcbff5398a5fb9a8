-- Trimmed titles with spaced-out letters collapsed, for corpus and queries.
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
titled AS (SELECT pid, 'corpus' AS source, name FROM corpus UNION ALL SELECT pid, 'query', name FROM challenge_set)
SELECT pid, source, name, regexp_replace(regexp_replace(trim(coalesce(name, ''), ' '), ' (\w) (\w) ', '\1\2', 'g'), '(\w) (\w) (\w)$', '\1\2\3') AS clean FROM titled
