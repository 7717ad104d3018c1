-- Files, empty files, bytes and latest write per lake directory.
SELECT dir,
       TRY_CAST(regexp_extract(dir || '/', '(^|/)year=([^/]*)/', 2) AS INTEGER) AS year,
       TRY_CAST(regexp_extract(dir || '/', '(^|/)month=([^/]*)/', 2) AS INTEGER) AS month,
       TRY_CAST(regexp_extract(dir || '/', '(^|/)day=([^/]*)/', 2) AS INTEGER) AS day,
       CASE WHEN regexp_matches(dir || '/', '(^|/)zone=[^/]*/')
            THEN regexp_extract(dir || '/', '(^|/)zone=([^/]*)/', 2) END AS zone_dir,
       count(*) AS files, count(*) FILTER (WHERE size_bytes = 0) AS empty_files,
       CAST(sum(size_bytes) AS BIGINT) AS bytes, max(modified_at) AS last_modified
FROM (SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS dir, * FROM lake_files)
GROUP BY dir
