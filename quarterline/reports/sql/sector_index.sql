SELECT *, 100 * product(mean_growth) OVER (PARTITION BY sector ORDER BY bar_date) AS index_level
FROM (
    SELECT coalesce(sector, 'non_special') AS sector, bar_date, count(*) AS n_tickers,
           count(*) FILTER (growth > 1) AS n_up, count(*) FILTER (growth < 1) AS n_down,
           avg(growth) AS mean_growth
    FROM closes LEFT JOIN special_sectors USING (ticker)
    WHERE growth BETWEEN 0.5 AND 2
    GROUP BY ALL
)
