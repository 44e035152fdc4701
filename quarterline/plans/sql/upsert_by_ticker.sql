SELECT ticker, doc_id, tahun, triwulan, processed_at, n_facts,
       count(*) OVER issuer - 1 AS n_replaced, period = max(period) OVER issuer AS is_latest_period
FROM document_totals
WINDOW issuer AS (PARTITION BY ticker)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY processed_at DESC, doc_id DESC) = 1
