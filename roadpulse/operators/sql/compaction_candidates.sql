-- Directories with at least 10 files below 1 MiB.
SELECT dir, count(*) AS files, count(*) FILTER (WHERE size_bytes < 1048576) AS small_files,
       CAST(sum(size_bytes) AS BIGINT) AS bytes,
       CAST(round(CAST(sum(size_bytes) AS DECIMAL(38, 10)) / count(*), 2) AS DOUBLE) AS mean_file_bytes
FROM (SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS dir, * FROM lake_files)
GROUP BY dir HAVING count(*) FILTER (WHERE size_bytes < 1048576) >= 10
