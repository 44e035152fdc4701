SELECT ticker, bar_date, close_price,
       CASE WHEN count(*) OVER span = 20 THEN avg(close_price) OVER span END AS mean_close,
       CASE WHEN count(*) OVER span = 20 THEN max(close_price) OVER span END AS max_close,
       CASE WHEN count(*) OVER span = 20 THEN min(close_price) OVER span END AS min_close,
       CASE WHEN count(growth) OVER span = 20 THEN stddev_samp(growth) OVER span END AS volatility
FROM closes
WINDOW span AS (PARTITION BY ticker ORDER BY bar_date ROWS 19 PRECEDING)
