SELECT ticker AS emiten, tahun, triwulan, sector,
       max(amount) FILTER (metric = 'total_assets') AS total_assets,
       max(amount) FILTER (metric = 'total_liabilities') AS total_liabilities,
       max(amount) FILTER (metric = 'total_equity') AS total_equity,
       max(amount) FILTER (metric = 'cash') AS cash,
       max(amount) FILTER (metric = 'receivables') AS receivables,
       max(amount) FILTER (metric = 'borrowings') AS borrowings,
       max(amount) FILTER (metric = 'revenue') AS revenue,
       max(amount) FILTER (metric = 'net_profit') AS net_profit,
       max(amount) FILTER (metric = 'deposits') AS deposits,
       max(amount) FILTER (metric = 'reserves') AS reserves
FROM filings LEFT JOIN amounts USING (ticker, tahun, triwulan, sector)
GROUP BY ALL
