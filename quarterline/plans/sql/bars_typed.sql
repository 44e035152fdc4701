WITH judged AS (
    SELECT download_id,
           CASE WHEN ticker IS NULL THEN 'bad_symbol' WHEN bar_date IS NULL THEN 'no_data'
                WHEN volume IS NULL THEN 'no_volume' ELSE 'ok' END AS status
    FROM downloads
)
SELECT download_id, status, sha256(bar_date || '|' || ticker)[1:24] AS bar_id, ticker,
       bar_date || 'T00:00:00' AS iso_date, open_price, high_price, low_price, close_price, volume,
       dividends, stock_splits
FROM judged LEFT JOIN usable_downloads USING (download_id)
