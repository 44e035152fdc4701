SELECT ticker, l.bar_date AS as_of, l.close_price,
       count(*) FILTER (d.dividend > 0) AS n_payouts, sum(d.per_share) AS dividends,
       sum(d.per_share) / l.close_price AS dividend_yield
FROM (SELECT * FROM closes QUALIFY bar_no = max(bar_no) OVER (PARTITION BY ticker)) l
JOIN (
    SELECT *, dividend * split / product(split) OVER (PARTITION BY ticker ORDER BY bar_date DESC)
              AS per_share
    FROM closes
) d USING (ticker)
WHERE d.bar_date > l.bar_date - INTERVAL 12 MONTH
GROUP BY ticker, l.bar_date, l.close_price
