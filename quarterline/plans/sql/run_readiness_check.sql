SELECT (period_end + 1 + INTERVAL 1 MONTH)::DATE AS run_date, tahun, triwulan,
       'filings' || period AS source_name, 'filings_' || period || '_transformed' AS target_name,
       count(doc_id) AS n_documents, count(DISTINCT ticker) AS n_tickers, count(doc_id) > 0 AS ready
FROM periods LEFT JOIN filing_docs USING (tahun, triwulan)
WHERE period BETWEEN '2022TW4' AND '2025TW2'
GROUP BY ALL
