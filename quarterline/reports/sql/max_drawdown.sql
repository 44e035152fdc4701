WITH levels AS (
    SELECT ticker, bar_date, count(*) OVER (PARTITION BY ticker) AS n_bars,
           close_price * product(split) OVER (PARTITION BY ticker ORDER BY bar_date) AS level
    FROM closes
), falls AS (
    SELECT t.ticker, t.n_bars, t.level / p.level AS trough_ratio, p.bar_date AS peak_date,
           t.bar_date AS trough_date
    FROM levels t JOIN levels p ON p.ticker = t.ticker AND p.bar_date <= t.bar_date
    QUALIFY row_number() OVER (
        PARTITION BY t.ticker, t.bar_date ORDER BY p.level DESC, p.bar_date DESC) = 1
)
SELECT * FROM falls
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY trough_ratio, peak_date, trough_date) = 1
