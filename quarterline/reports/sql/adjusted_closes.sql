SELECT ticker, bar_date, close_price,
       close_price / coalesce(product(split) OVER later, 1) AS split_adjusted_close,
       split_adjusted_close / coalesce(product(1 + dividend / close_price) OVER later, 1)
           AS adjusted_close
FROM closes
WINDOW later AS (
    PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
