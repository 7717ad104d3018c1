-- Lines stored two or more times in one lake directory.
SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS dir, line, count(*) AS copies,
       count(DISTINCT file_path) AS files, min(file_path) AS first_file, max(file_path) AS last_file
FROM lake_lines GROUP BY 1, 2 HAVING count(*) >= 2
