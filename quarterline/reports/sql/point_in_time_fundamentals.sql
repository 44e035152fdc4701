WITH known AS (
    SELECT last_day(month) AS as_of, ticker, tahun, triwulan, received_at
    FROM generate_series(DATE '2023-05-01', DATE '2025-06-01', INTERVAL 1 MONTH) months(month)
    JOIN versions ON received_at::DATE <= last_day(month)
    QUALIFY row_number() OVER (
        PARTITION BY month, ticker ORDER BY tahun DESC, triwulan DESC, received_at DESC) = 1
)
SELECT as_of, ticker, tahun, triwulan, received_at,
       max(number) FILTER (fact_key = 'TotalAssets_CurrentInstant') AS total_assets,
       max(number) FILTER (fact_key = 'TotalEquity_CurrentInstant') AS total_equity,
       max(number) FILTER (fact_key = 'NetProfit_CurrentYtd') AS net_profit
FROM known LEFT JOIN last_facts USING (ticker, tahun, triwulan, received_at)
GROUP BY ALL
