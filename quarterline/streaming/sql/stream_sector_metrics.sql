SELECT tahun, triwulan, sector, metric, count(*) AS n_filings, sum(amount) AS total
FROM amounts GROUP BY ALL
