WITH wanted AS (
    SELECT ticker, tahun, triwulan
    FROM headed_tickers, (SELECT DISTINCT tahun, triwulan FROM documents)
    EXCEPT SELECT ticker, tahun, triwulan FROM documents
)
SELECT ticker, tahun, triwulan,
       'https://filings.example/Tahun%20' || tahun || '/' || triwulan || '/' || ticker
           || '/instance.zip' AS url,
       ticker || '_' || tahun || '_' || triwulan || '.json' AS json_name,
       count(archive_id) AS n_landed
FROM wanted LEFT JOIN files USING (ticker, tahun, triwulan)
GROUP BY ALL
