WITH arrivals AS (
    SELECT ticker, tahun, triwulan, period_end, min(received_at)::DATE AS arrival,
           count(DISTINCT received_at) AS n_versions
    FROM elements GROUP BY ALL
)
SELECT tahun, triwulan, coalesce(sector, 'non_special') AS sector, count(*) AS n_filings,
       count(*) FILTER (arrival > period_end + 1 + INTERVAL 1 MONTH) AS n_late,
       count(*) FILTER (n_versions > 1) AS n_refiled,
       median((arrival - period_end)::DOUBLE) AS median_lag, max(arrival - period_end) AS max_lag
FROM arrivals LEFT JOIN special_sectors USING (ticker)
GROUP BY ALL
