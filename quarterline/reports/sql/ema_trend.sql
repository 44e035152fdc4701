WITH RECURSIVE averages AS (
    SELECT ticker, bar_no, bar_date, close_price, close_price AS ema_12, close_price AS ema_26
    FROM closes WHERE bar_no = 1
    UNION ALL
    SELECT c.ticker, c.bar_no, c.bar_date, c.close_price,
           2 / 13 * c.close_price + 11 / 13 * ema_12, 2 / 27 * c.close_price + 25 / 27 * ema_26
    FROM averages a JOIN closes c ON c.ticker = a.ticker AND c.bar_no = a.bar_no + 1
)
SELECT * EXCLUDE (bar_no) FROM averages
