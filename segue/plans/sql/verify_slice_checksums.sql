-- MD5 of each delivered file's bytes against the manifest.
WITH files AS (
    SELECT file, md5(string_agg(text || chr(10), '' ORDER BY line_no)) AS actual_md5 FROM slice_lines GROUP BY file),
both_sides AS (
    SELECT coalesce(f.file, m.file) AS file, m.md5 AS expected_md5, f.actual_md5
    FROM files f FULL OUTER JOIN slice_manifest m ON f.file = m.file)
SELECT file,
       CASE WHEN actual_md5 IS NULL THEN 'missing' WHEN expected_md5 IS NULL THEN 'unlisted'
            WHEN lower(expected_md5) = actual_md5 THEN 'ok' ELSE 'mismatch' END AS status,
       expected_md5, actual_md5
FROM both_sides
