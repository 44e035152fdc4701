WITH months AS (
    SELECT ticker, date_trunc('month', bar_date)::DATE AS month_start,
           arg_max(close_price, bar_date) AS last_close,
           product(growth) FILTER (growth BETWEEN 0.5 AND 2) AS growth
    FROM closes GROUP BY ALL
), eves AS (
    SELECT ticker, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, last_close FROM months
), valued AS (
    SELECT * FROM eves JOIN document_totals USING (ticker)
    WHERE processed_at < month_start AND month_start IN (SELECT month_start FROM months)
    QUALIFY row_number() OVER (
        PARTITION BY ticker, month_start
        ORDER BY quarter_no DESC, processed_at DESC, doc_id DESC) = 1
), members AS (
    SELECT ticker, month_start,
           1 + 5 * (row_number() OVER (
               PARTITION BY month_start
               ORDER BY last_close * shares::DOUBLE / equity::DOUBLE, ticker) - 1)
             // count(*) OVER (PARTITION BY month_start) AS portfolio
    FROM valued WHERE shares > 0 AND equity > 0
)
SELECT *, product(mean_growth) OVER (PARTITION BY portfolio ORDER BY month_start) AS total_growth
FROM (
    SELECT month_start, portfolio::INT AS portfolio, count(*) AS n_tickers,
           avg(coalesce(growth, 1)) AS mean_growth
    FROM members LEFT JOIN months USING (ticker, month_start) GROUP BY ALL
)
