-- 20 equal-width buckets of list length, empty buckets kept, last bucket closed.
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
v AS (SELECT CAST(coalesce(len(tracks), 0) AS DOUBLE) AS x FROM corpus),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
nb AS (SELECT lo, hi, CASE WHEN lo = hi THEN 1 ELSE 20 END AS n FROM b WHERE lo IS NOT NULL),
grid AS (SELECT lo, hi, n, unnest(range(0, n)) AS bucket FROM nb),
counted AS (
    SELECT CASE WHEN nb.lo = nb.hi THEN 0 ELSE least(CAST(floor((x - nb.lo) * nb.n / (nb.hi - nb.lo)) AS BIGINT), nb.n - 1) END AS bucket,
           count(*) AS c
    FROM v, nb GROUP BY 1)
SELECT CAST(g.bucket AS INTEGER) AS bucket, g.lo + g.bucket * (g.hi - g.lo) / g.n AS lower,
       CASE WHEN g.bucket = g.n - 1 THEN g.hi ELSE g.lo + (g.bucket + 1) * (g.hi - g.lo) / g.n END AS upper,
       CAST(coalesce(c.c, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN counted c ON c.bucket = g.bucket
