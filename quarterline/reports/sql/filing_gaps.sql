WITH missing AS (
    SELECT ticker, quarter_no, period
    FROM (SELECT ticker, min(quarter_no) AS first FROM filings GROUP BY ticker)
    JOIN periods ON quarter_no BETWEEN first AND (SELECT max(quarter_no) FROM filings)
    EXCEPT SELECT ticker, quarter_no, period FROM filings
)
SELECT ticker, min(period) AS from_period, max(period) AS to_period, count(*) AS n_missing,
       max(period) = (SELECT max(period) FROM filings) AS ongoing
FROM (
    SELECT *, quarter_no - row_number() OVER (PARTITION BY ticker ORDER BY quarter_no) AS run
    FROM missing
)
GROUP BY ticker, run
