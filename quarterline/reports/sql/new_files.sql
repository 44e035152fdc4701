SELECT file_path, min(modified_at) AS first_modified_at, count(*) AS n_files,
       lower(file_path) LIKE '%.zip' AS finished
FROM filing_archives
WHERE file_path NOT IN (
    SELECT file_path FROM filing_archives WHERE modified_at < TIMESTAMP '2025-05-01')
GROUP BY file_path
