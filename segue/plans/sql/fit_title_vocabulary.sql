-- Vocabulary of canonical title words of the corpus.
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
bags AS (SELECT pid, source, w AS features FROM words),
fstats AS (
    SELECT term, count(*) AS tf, count(DISTINCT pid) AS df
    FROM (SELECT pid, unnest(features) AS term FROM bags WHERE source = 'corpus') GROUP BY term),
fvocab AS (SELECT term, row_number() OVER (ORDER BY tf DESC, term) AS tid, tf, df FROM fstats WHERE df >= 2)
SELECT term, CAST(tid AS INTEGER) AS tid, CAST(tf AS BIGINT) AS tf, CAST(df AS BIGINT) AS df FROM fvocab
