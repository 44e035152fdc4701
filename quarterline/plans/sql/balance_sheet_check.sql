SELECT ticker, tahun, triwulan, assets AS total_assets, liabilities AS total_liabilities,
       equity AS total_equity, assets - liabilities - equity AS difference,
       CASE WHEN difference IS NULL THEN 'incomplete' WHEN difference = 0 THEN 'balanced'
            ELSE 'unbalanced' END AS status
FROM filings
