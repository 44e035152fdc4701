SELECT ticker, tahun, triwulan, archive_id, file_path, modified_at,
       count(*) OVER filing AS n_files, count(DISTINCT file_bytes) OVER filing AS n_contents
FROM files WHERE ticker IS NOT NULL AND lower(file_name) LIKE '%.zip'
WINDOW filing AS (PARTITION BY ticker, tahun, triwulan)
QUALIFY row_number() OVER (
    PARTITION BY ticker, tahun, triwulan ORDER BY modified_at DESC, archive_id DESC) = 1
