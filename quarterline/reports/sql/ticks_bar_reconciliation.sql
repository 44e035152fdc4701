SELECT t.ticker, trade_date AS bar_date, count(*) AS n_trades, sum(quantity)::BIGINT AS tape_volume,
       volume AS bar_volume,
       CASE WHEN isfinite(low_price) AND low_price > 0 AND isfinite(high_price) AND high_price > 0
            THEN count(*) FILTER (price < low_price OR price > high_price) END AS n_outside,
       CASE WHEN bar_id IS NULL THEN 'no_bar' WHEN n_outside IS NULL THEN 'bad_bar'
            WHEN n_outside > 0 THEN 'outside_range' ELSE 'ok' END AS status
FROM trades t LEFT JOIN bars b ON b.ticker = t.ticker AND b.bar_date = trade_date
GROUP BY t.ticker, trade_date, bar_id, volume, low_price, high_price
