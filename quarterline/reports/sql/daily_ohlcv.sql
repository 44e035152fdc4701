SELECT ticker, trade_date AS bar_date, first(price ORDER BY traded_at, trade_id) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY traded_at, trade_id) AS close_price, sum(quantity)::BIGINT AS volume,
       count(*) AS n_trades, sum(price * quantity) / sum(quantity) AS vwap
FROM trades GROUP BY ALL
