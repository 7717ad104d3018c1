-- Files written more than an hour after the UTC end of their day directory.
WITH f AS (
  SELECT file_path, modified_at,
         TRY_CAST(regexp_extract(file_path, '(^|/)year=([^/]*)/', 2) || '-' ||
                  regexp_extract(file_path, '(^|/)month=([^/]*)/', 2) || '-' ||
                  regexp_extract(file_path, '(^|/)day=([^/]*)/', 2) AS DATE) AS d
  FROM lake_files
), late AS (
  SELECT file_path, d, modified_at, epoch_us(modified_at) - epoch_us(CAST(d + 1 AS TIMESTAMP)) AS delay_us
  FROM f WHERE d IS NOT NULL
)
SELECT l.file_path, strftime(l.d, '%Y-%m-%d') AS dir_date, l.modified_at,
       CAST((CAST(delay_us AS HUGEINT) * 100 + 1800000000) // 3600000000 AS DOUBLE) / 100 AS delay_hours,
       (SELECT count(*) FROM lake_lines x WHERE x.file_path = l.file_path) AS lines
FROM late l WHERE delay_us > 3600000000
