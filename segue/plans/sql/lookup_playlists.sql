-- Corpus rows of a fixed list of pids (with a repeat and an unknown id).
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
)
SELECT * FROM corpus WHERE pid IN (0, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 5, -1)
