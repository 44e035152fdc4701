SELECT ticker, tahun, triwulan, received_at,
       max(number) FILTER (fact_key = 'TotalAssets_CurrentInstant') AS total_assets,
       max(number) FILTER (fact_key = 'TotalLiabilities_CurrentInstant') AS total_liabilities,
       max(number) FILTER (fact_key = 'TotalEquity_CurrentInstant') AS total_equity,
       max(number) FILTER (fact_key = 'CashOnHand_CurrentInstant') AS cash_on_hand,
       max(number) FILTER (fact_key = 'TotalRevenue_CurrentYtd') AS revenue,
       max(number) FILTER (fact_key = 'NetProfit_CurrentYtd') AS net_profit,
       max(number) FILTER (fact_key = 'NetProfit_PriorYtd') AS prior_net_profit,
       max(number) FILTER (fact_key = 'EarningsPerShare_CurrentYtd') AS earnings_per_share
FROM versions LEFT JOIN last_facts USING (ticker, tahun, triwulan, received_at)
WHERE next_at IS NULL
GROUP BY ALL
