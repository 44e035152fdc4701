SELECT ticker, bar_date, close_price, previous_date, growth - 1 AS price_return,
       (close_price + dividend) * split / previous_close - 1 AS total_return
FROM closes
