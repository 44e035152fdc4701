SELECT ticker, tahun, triwulan, sector,
       CASE WHEN equity > 0 THEN liabilities / equity END AS debt_to_equity,
       CASE WHEN revenue > 0 THEN profit / revenue END AS net_margin,
       CASE WHEN assets > 0 THEN profit / assets * 4 / quarter END AS return_on_assets,
       CASE WHEN equity > 0 THEN profit / equity * 4 / quarter END AS return_on_equity
FROM filings
