-- Listed size of every file against the bytes of its stored lines joined by newlines.
WITH per_file AS (
  SELECT file_path, count(*) AS lines, sum(octet_length(encode(line))) + count(*) - 1 AS line_bytes
  FROM lake_lines GROUP BY file_path
)
SELECT coalesce(f.file_path, p.file_path) AS file_path, f.file_path IS NOT NULL AS listed, f.size_bytes,
       coalesce(p.lines, 0) AS lines, CAST(coalesce(p.line_bytes, 0) AS BIGINT) AS line_bytes,
       coalesce(f.file_path IS NOT NULL AND f.size_bytes = coalesce(p.line_bytes, 0), false) AS consistent
FROM lake_files f FULL OUTER JOIN per_file p ON f.file_path = p.file_path
