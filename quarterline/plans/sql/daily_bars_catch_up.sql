SELECT ticker, bar_date, download_id, open_price, high_price, low_price, close_price, volume,
       dividends, stock_splits, strftime(fetched_at, '%m_%Y') AS month_label
FROM last_downloads SEMI JOIN headed_tickers USING (ticker) ANTI JOIN bars USING (ticker, bar_date)
