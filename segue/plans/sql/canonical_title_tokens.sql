-- Canonical tokens: cleaned, lower-cased, split at whitespace, trailing empty
-- tokens dropped (an empty title keeps one), stop words removed.
WITH corpus AS (
    SELECT * FROM playlists
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
titled AS (SELECT pid, 'corpus' AS source, name FROM corpus UNION ALL SELECT pid, 'query', name FROM challenge_set),
cleaned AS (SELECT pid, source, lower(regexp_replace(regexp_replace(trim(coalesce(name, ''), ' '), ' (\w) (\w) ', '\1\2', 'g'), '(\w) (\w) (\w)$', '\1\2\3')) AS c FROM titled),
split AS (SELECT pid, source, c, string_split_regex(c, '[ \t\n\v\f\r]') AS parts FROM cleaned),
trimmed AS (
    SELECT pid, source,
           CASE WHEN c = '' THEN [''] ELSE
             parts[1:coalesce(list_max(list_transform(parts, lambda x, i: CASE WHEN x <> '' THEN i END)), 0)] END AS toks
    FROM split)
SELECT pid, source, list_filter(toks, lambda t: NOT list_contains(['i','me','my','myself','we','our','ours','ourselves','you','your','yours','yourself','yourselves','he','him','his','himself','she','her','hers','herself','it','its','itself','they','them','their','theirs','themselves','what','which','who','whom','this','that','these','those','am','is','are','was','were','be','been','being','have','has','had','having','do','does','did','doing','a','an','the','and','but','if','or','because','as','until','while','of','at','by','for','with','about','against','between','into','through','during','before','after','above','below','to','from','up','down','in','out','on','off','over','under','again','further','then','once','here','there','when','where','why','how','all','any','both','each','few','more','most','other','some','such','no','nor','not','only','own','same','so','than','too','very','s','t','can','will','just','don','should','now','i''ll','you''ll','he''ll','she''ll','we''ll','they''ll','i''d','you''d','he''d','she''d','we''d','they''d','i''m','you''re','he''s','she''s','it''s','we''re','they''re','i''ve','we''ve','you''ve','they''ve','isn''t','aren''t','wasn''t','weren''t','haven''t','hasn''t','hadn''t','don''t','doesn''t','didn''t','won''t','wouldn''t','shan''t','shouldn''t','mustn''t','can''t','couldn''t','cannot','could','here''s','how''s','let''s','ought','that''s','there''s','what''s','when''s','where''s','who''s','why''s','would'], t)) AS tokens FROM trimmed
