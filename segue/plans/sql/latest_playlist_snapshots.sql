-- The corpus: the newest snapshot of every playlist.
SELECT * FROM playlists
QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
