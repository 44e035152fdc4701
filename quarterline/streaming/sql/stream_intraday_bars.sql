SELECT ticker, time_bucket(INTERVAL 5 MINUTE, traded_at) AS bar_start,
       first(price ORDER BY traded_at, trade_id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY traded_at, trade_id) AS close_price,
       sum(quantity)::BIGINT AS volume, count(*) AS n_trades
FROM trades GROUP BY ALL
