-- Token counts of query titles before and after cleaning (no stop-word removal).
WITH q AS (SELECT pid, name, lower(coalesce(name, '')) AS b, lower(regexp_replace(regexp_replace(trim(coalesce(name, ''), ' '), ' (\w) (\w) ', '\1\2', 'g'), '(\w) (\w) (\w)$', '\1\2\3')) AS a FROM challenge_set),
s AS (SELECT pid, name, b, a, string_split_regex(b, '[ \t\n\v\f\r]') AS pb, string_split_regex(a, '[ \t\n\v\f\r]') AS pa FROM q)
SELECT pid, name,
       CAST(CASE WHEN b = '' THEN 1 ELSE coalesce(list_max(list_transform(pb, lambda x, i: CASE WHEN x <> '' THEN i END)), 0) END AS INTEGER) AS tokens_before,
       CAST(CASE WHEN a = '' THEN 1 ELSE coalesce(list_max(list_transform(pa, lambda x, i: CASE WHEN x <> '' THEN i END)), 0) END AS INTEGER) AS tokens_after
FROM s
