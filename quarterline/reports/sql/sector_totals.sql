SELECT tahun, triwulan, coalesce(sector, 'all') AS sector, count(*) AS n_filings,
       sum(assets) AS total_assets, sum(profit) AS net_profit,
       count(*) FILTER (profit < 0) AS n_losses,
       sum(pow(assets::DOUBLE, 2)) FILTER (assets > 0)
           / pow(sum(assets::DOUBLE) FILTER (assets > 0), 2) AS concentration
FROM filings GROUP BY tahun, triwulan, ROLLUP (filings.sector)
