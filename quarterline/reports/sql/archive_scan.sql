SELECT archive_id, ticker, tahun, triwulan, file_name, octet_length(file_bytes) AS file_size,
       lower(file_name) LIKE '%.zip' AS zip_name,
       coalesce(hex(file_bytes) LIKE '504B0304%', false) AS zip_signature, modified_at
FROM files
