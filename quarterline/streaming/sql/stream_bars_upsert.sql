SELECT ticker, bar_date, download_id, open_price, high_price, low_price, close_price, volume,
       dividends, stock_splits, strftime(bar_date, '%m_%Y') AS month_label
FROM last_downloads
