SELECT * FROM (
    SELECT t.ticker, trade_date,
           CASE WHEN 100 * price > 105 * close_price THEN 'up'
                WHEN 100 * price < 95 * close_price THEN 'down' END AS direction,
           trade_id, traded_at, price, close_price AS previous_close
    FROM trades t ASOF JOIN closes c ON t.ticker = c.ticker AND trade_date > bar_date
)
WHERE direction IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date, direction ORDER BY traded_at, trade_id) = 1
