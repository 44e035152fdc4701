WITH latest AS (
    SELECT * FROM downloads WHERE bar_date IS NOT NULL AND fetched_at < TIMESTAMP '2025-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY ticker ORDER BY bar_date DESC, fetched_at DESC, download_id DESC) = 1
)
SELECT ticker,
       CASE WHEN l.bar_date IS NULL THEN 'no_data'
            WHEN l.volume IS NULL THEN 'rejected'
            WHEN is_stored THEN 'already_stored'
            ELSE 'appended' END AS outcome,
       bar_date, open_price, high_price, low_price, close_price, volume, dividends, stock_splits,
       CASE WHEN outcome = 'appended' THEN '06_2025' END AS month_label,
       CASE WHEN outcome = 'appended' THEN sha256(bar_date || '|' || ticker)[1:24] END AS bar_id
FROM headed_tickers
LEFT JOIN latest l USING (ticker)
LEFT JOIN (SELECT ticker, bar_date, true AS is_stored FROM bars) USING (ticker, bar_date)
