-- Up to 100 nearest corpus playlists per query among min-hash candidates.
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
    FROM scored QUALIFY rank <= 100)
SELECT * FROM neighbors
