-- Exact titles held by at least 1% of corpus playlists.
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
total AS (SELECT count(*) AS n FROM corpus)
SELECT name, CAST(count(*) AS BIGINT) AS playlists, CAST(count(*) AS DOUBLE) / any_value(total.n) AS share
FROM corpus, total WHERE name IS NOT NULL GROUP BY name
HAVING CAST(count(*) AS DOUBLE) / any_value(total.n) >= 0.01
