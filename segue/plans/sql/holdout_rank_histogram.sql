-- Held-out tracks by their rank in the uncut continuations: 11 equal-width buckets, empty ones kept.
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
both_sets AS (SELECT pid, name, tracks, 'corpus' AS source FROM corpus
              UNION ALL SELECT pid, name, tracks, 'query' FROM challenge_set),
words AS (
    SELECT pid, source,
           list_filter(string_split_regex(lower(regexp_replace(regexp_replace(trim(coalesce(name, ''), ' '), ' (\w) (\w) ', '\1\2', 'g'), '(\w) (\w) (\w)$', '\1\2\3')), '[ \t\n\v\f\r]'),
                       lambda t: t <> '' AND NOT list_contains(['i','me','my','myself','we','our','ours','ourselves','you','your','yours','yourself','yourselves','he','him','his','himself','she','her','hers','herself','it','its','itself','they','them','their','theirs','themselves','what','which','who','whom','this','that','these','those','am','is','are','was','were','be','been','being','have','has','had','having','do','does','did','doing','a','an','the','and','but','if','or','because','as','until','while','of','at','by','for','with','about','against','between','into','through','during','before','after','above','below','to','from','up','down','in','out','on','off','over','under','again','further','then','once','here','there','when','where','why','how','all','any','both','each','few','more','most','other','some','such','no','nor','not','only','own','same','so','than','too','very','s','t','can','will','just','don','should','now','i''ll','you''ll','he''ll','she''ll','we''ll','they''ll','i''d','you''d','he''d','she''d','we''d','they''d','i''m','you''re','he''s','she''s','it''s','we''re','they''re','i''ve','we''ve','you''ve','they''ve','isn''t','aren''t','wasn''t','weren''t','haven''t','hasn''t','hadn''t','don''t','doesn''t','didn''t','won''t','wouldn''t','shan''t','shouldn''t','mustn''t','can''t','couldn''t','cannot','could','here''s','how''s','let''s','ought','that''s','there''s','what''s','when''s','where''s','who''s','why''s','would'], t)) AS w,
           list_filter(list_transform(coalesce(tracks, []), lambda x: x.track_uri),
                       lambda u: NOT regexp_full_match(coalesce(u, ''), '[ \t\n\v\f\r]*')) AS tu,
           list_filter(list_transform(coalesce(tracks, []), lambda x: x.artist_uri),
                       lambda u: NOT regexp_full_match(coalesce(u, ''), '[ \t\n\v\f\r]*')) AS au
    FROM both_sets),
bags AS (SELECT pid, source, list_concat(w, tu, au) AS features FROM words),
fstats AS (
    SELECT term, count(*) AS tf, count(DISTINCT pid) AS df
    FROM (SELECT pid, unnest(features) AS term FROM bags WHERE source = 'corpus') GROUP BY term),
fvocab AS (SELECT term, row_number() OVER (ORDER BY tf DESC, term) AS tid, tf, df FROM fstats WHERE df >= 2),
hits AS (
    SELECT b.pid, b.source, CAST(v.tid - 1 AS INTEGER) AS idx, CAST(count(*) AS INTEGER) AS cnt
    FROM (SELECT pid, source, unnest(features) AS term FROM bags) b JOIN fvocab v ON v.term = b.term
    GROUP BY b.pid, b.source, v.tid),
sets AS (SELECT pid, source, idx FROM hits),
sizes AS (SELECT pid, source, count(*) AS n FROM sets GROUP BY pid, source HAVING count(*) >= 2),
qs AS (SELECT s.pid, s.idx FROM sets s JOIN sizes z ON z.pid = s.pid AND z.source = s.source WHERE s.source = 'query'),
cs AS (SELECT s.pid, s.idx FROM sets s JOIN sizes z ON z.pid = s.pid AND z.source = s.source WHERE s.source = 'corpus'),
qn AS (SELECT pid, n FROM sizes WHERE source = 'query'),
cn AS (SELECT pid, n FROM sizes WHERE source = 'corpus'),
ns AS (SELECT * FROM (VALUES (5)) v(n)),
pe AS (SELECT pid, unnest(tracks) AS t, generate_subscripts(tracks, 1) AS i FROM corpus),
firsts AS (SELECT pid, t.track_uri AS u, min(i) AS f, arg_min(t.artist_uri, i) AS a FROM pe
           WHERE NOT regexp_full_match(coalesce(t.track_uri, ''), '[ \t\n\v\f\r]*') GROUP BY pid, t.track_uri),
numbered AS (SELECT pid, u, a, row_number() OVER (PARTITION BY pid ORDER BY f) AS r,
                    count(*) OVER (PARTITION BY pid) AS d FROM firsts),
split AS (SELECT ns.n, x.pid, x.u, x.a, x.r <= ns.n AS is_seed FROM numbered x, ns WHERE x.d > ns.n),
qterms AS (SELECT n, pid, u AS term FROM split WHERE is_seed
           UNION ALL SELECT n, pid, a FROM split WHERE is_seed AND NOT regexp_full_match(coalesce(a, ''), '[ \t\n\v\f\r]*')),
tq AS (SELECT DISTINCT q.n, q.pid, CAST(v.tid - 1 AS INTEGER) AS idx FROM qterms q JOIN fvocab v ON v.term = q.term),
tqn AS (SELECT n, pid, count(*) AS qn FROM tq GROUP BY n, pid),
shared AS (SELECT q.n, q.pid, c.pid AS recpid, count(*) AS s FROM tq q JOIN cs c ON c.idx = q.idx
           WHERE c.pid <> q.pid GROUP BY q.n, q.pid, c.pid),
nb AS (SELECT sh.n, sh.pid, sh.recpid,
              1.0 - CAST(sh.s AS DOUBLE) / CAST(a.qn + b.n - sh.s AS DOUBLE) AS distance
       FROM shared sh JOIN tqn a ON a.n = sh.n AND a.pid = sh.pid JOIN cn b ON b.pid = sh.recpid
       QUALIFY row_number() OVER (PARTITION BY sh.n, sh.pid ORDER BY distance, sh.recpid) <= 100),
entries AS (SELECT pid AS recpid, unnest(tracks).track_uri AS track_uri FROM corpus),
votes AS (SELECT n.n, n.pid, e.track_uri, count(*) AS votes FROM nb n JOIN entries e ON e.recpid = n.recpid
          WHERE NOT regexp_full_match(coalesce(e.track_uri, ''), '[ \t\n\v\f\r]*') GROUP BY n.n, n.pid, e.track_uri),
tstats AS (SELECT track_uri AS term, count(*) AS tf, count(DISTINCT recpid) AS df FROM entries
           WHERE NOT regexp_full_match(coalesce(track_uri, ''), '[ \t\n\v\f\r]*') GROUP BY track_uri),
tvocab AS (SELECT term, row_number() OVER (ORDER BY tf DESC, term) AS tid FROM tstats WHERE df >= 2),
qseeds AS (SELECT DISTINCT track_uri FROM (SELECT unnest(tracks).track_uri AS track_uri FROM challenge_set)
           WHERE NOT regexp_full_match(coalesce(track_uri, ''), '[ \t\n\v\f\r]*')),
pool AS (SELECT term AS track_uri, row_number() OVER (ORDER BY tid) AS position FROM tvocab
         WHERE term NOT IN (SELECT track_uri FROM qseeds) QUALIFY position <= 600),
cands AS (SELECT v.n, v.pid, v.track_uri, row_number() OVER (PARTITION BY v.n, v.pid ORDER BY v.votes DESC, t.tid) AS r
          FROM votes v JOIN tvocab t ON t.term = v.track_uri
          WHERE NOT EXISTS (SELECT 1 FROM split s WHERE s.n = v.n AND s.pid = v.pid AND s.is_seed AND s.u = v.track_uri)),
tests AS (SELECT DISTINCT n, pid FROM split),
listed AS (
    SELECT n, pid, track_uri, 0 AS part, r AS o FROM cands
    UNION ALL
    SELECT t.n, t.pid, p.track_uri, 1, p.position FROM tests t, pool p
    WHERE NOT EXISTS (SELECT 1 FROM cands c WHERE c.n = t.n AND c.pid = t.pid AND c.track_uri = p.track_uri)),
ranked AS (SELECT n, pid, track_uri, row_number() OVER (PARTITION BY n, pid ORDER BY part, o) AS rank FROM listed),
held AS (SELECT s.n, s.pid, s.u AS track_uri, CAST(r.rank AS INTEGER) AS rank FROM split s
         LEFT JOIN ranked r ON r.n = s.n AND r.pid = s.pid AND r.track_uri = s.u WHERE NOT s.is_seed),
edges AS (SELECT CAST(min(rank) AS DOUBLE) AS lo, CAST(max(rank) AS DOUBLE) AS hi FROM held),
sized AS (SELECT lo, hi, CASE WHEN lo = hi THEN 1 ELSE 11 END AS b FROM edges WHERE lo IS NOT NULL),
grid AS (SELECT lo, hi, b, unnest(range(0, b)) AS bucket FROM sized),
counted AS (SELECT CASE WHEN lo = hi THEN 0 ELSE least(CAST(floor((rank - lo) * b / (hi - lo)) AS BIGINT), b - 1) END AS bucket,
                   count(*) AS tracks FROM held, sized WHERE rank IS NOT NULL GROUP BY 1)
SELECT CAST(g.bucket AS INTEGER) AS bucket, g.lo + g.bucket * (g.hi - g.lo) / g.b AS lower,
       CASE WHEN g.bucket = g.b - 1 THEN g.hi ELSE g.lo + (g.bucket + 1) * (g.hi - g.lo) / g.b END AS upper,
       CAST(coalesce(c.tracks, 0) AS BIGINT) AS tracks
FROM grid g LEFT JOIN counted c ON c.bucket = g.bucket
