WITH listed AS (
    SELECT ticker, row_number() OVER (ORDER BY min((list_name, line_no))) AS fetch_no
    FROM list_entries WHERE headed GROUP BY ticker
)
SELECT run_date, ticker, tahun, triwulan, fetch_no,
       'https://mirror.example/Reports%20' || tahun || '/' || triwulan || '/' || ticker
       || '/instance.zip' AS url,
       EXISTS (
           FROM documents d
           WHERE (d.ticker, d.tahun, d.triwulan) = (listed.ticker, runs.tahun, runs.triwulan)
       ) AS already_stored
FROM listed, (
    VALUES (DATE '2025-05-01', '2025', 'TW1'), (DATE '2025-08-01', '2025', 'TW2')
) runs(run_date, tahun, triwulan)
