-- Artists ranked by entries over each query's artist-based neighbours.
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
entries AS (SELECT pid, unnest(tracks).artist_uri AS term FROM corpus),
astats AS (SELECT term, count(*) AS tf, count(DISTINCT pid) AS df FROM entries
           WHERE NOT regexp_full_match(coalesce(term, ''), '[ \t\n\v\f\r]*') GROUP BY term),
avocab AS (SELECT term, row_number() OVER (ORDER BY tf DESC, term) AS tid FROM astats WHERE df >= 2),
both_sets AS (SELECT pid, tracks, 'corpus' AS source FROM corpus UNION ALL SELECT pid, tracks, 'query' FROM challenge_set),
sets AS (SELECT DISTINCT b.pid, b.source, CAST(v.tid - 1 AS INTEGER) AS idx
         FROM (SELECT pid, source, unnest(tracks).artist_uri AS term FROM both_sets) b JOIN avocab v ON v.term = b.term),
sizes AS (SELECT pid, source, count(*) AS n FROM sets GROUP BY pid, source HAVING count(*) >= 2),
qs AS (SELECT s.pid, s.idx FROM sets s JOIN sizes z ON z.pid = s.pid AND z.source = s.source WHERE s.source = 'query'),
cs AS (SELECT s.pid, s.idx FROM sets s JOIN sizes z ON z.pid = s.pid AND z.source = s.source WHERE s.source = 'corpus'),
qn AS (SELECT pid, n FROM sizes WHERE source = 'query'),
cn AS (SELECT pid, n FROM sizes WHERE source = 'corpus'),
params AS (SELECT * FROM (VALUES (0, 1144947952, 273634490), (1, 59462776, 867066621), (2, 1347529893, 1439647284), (3, 1089205792, 640067592), (4, 258633008, 932951521)) p(t, a, b)),
qsig AS (SELECT q.pid, p.t, min(((CAST(q.idx AS BIGINT) + 1) * p.a + p.b) % 2038074743) AS h
         FROM qs q, params p GROUP BY q.pid, p.t),
csig AS (SELECT c.pid, p.t, min(((CAST(c.idx AS BIGINT) + 1) * p.a + p.b) % 2038074743) AS h
         FROM cs c, params p GROUP BY c.pid, p.t),
pairs AS (SELECT DISTINCT q.pid, c.pid AS recpid FROM qsig q JOIN csig c ON q.t = c.t AND q.h = c.h),
shared AS (
    SELECT pr.pid, pr.recpid, count(c.idx) AS s
    FROM pairs pr JOIN qs q ON q.pid = pr.pid LEFT JOIN cs c ON c.pid = pr.recpid AND c.idx = q.idx
    GROUP BY pr.pid, pr.recpid),
scored AS (
    SELECT sh.pid, sh.recpid, 1.0 - CAST(sh.s AS DOUBLE) / CAST(a.n + b.n - sh.s AS DOUBLE) AS distance
    FROM shared sh JOIN qn a ON a.pid = sh.pid JOIN cn b ON b.pid = sh.recpid),
neighbors AS (
    SELECT pid, CAST(row_number() OVER (PARTITION BY pid ORDER BY distance, recpid) AS INTEGER) AS rank, recpid, distance
    FROM scored QUALIFY rank <= 100),
aentries AS (SELECT pid AS recpid, unnest(tracks).artist_uri AS artist_uri FROM corpus),
votes AS (SELECT n.pid, e.artist_uri, CAST(count(*) AS BIGINT) AS votes FROM neighbors n JOIN aentries e ON e.recpid = n.recpid
          WHERE NOT regexp_full_match(coalesce(e.artist_uri, ''), '[ \t\n\v\f\r]*') GROUP BY n.pid, e.artist_uri)
SELECT pid, CAST(row_number() OVER (PARTITION BY pid ORDER BY votes DESC, artist_uri) AS INTEGER) AS rank, artist_uri, votes
FROM votes
