SELECT ticker, bar_date, bar_id, open_price, high_price, low_price, close_price, volume,
       coalesce(dividends, 0) AS dividends, coalesce(stock_splits, 0) AS stock_splits,
       strftime(bar_date, '%m_%Y') AS month_label, n_copies, n_closes
FROM bars JOIN (
    SELECT ticker, bar_date, count(*) AS n_copies,
           count(DISTINCT close_price) FILTER (isfinite(close_price)) AS n_closes
    FROM stored GROUP BY ALL
) USING (ticker, bar_date)
