SELECT ticker,
       ticker IN (SELECT ticker FROM headed_tickers) AS in_headed_list,
       ticker IN (SELECT ticker FROM list_entries WHERE NOT headed) AS in_headerless_list,
       ticker IN (SELECT emiten FROM sector_map) AS in_sector_map,
       (SELECT count(*) FROM filings f WHERE f.ticker = t.ticker) AS n_filings,
       (SELECT count(*) FROM bars b WHERE b.ticker = t.ticker) AS n_bar_days,
       (SELECT max(bar_date) FROM bars b WHERE b.ticker = t.ticker) AS last_bar_date
FROM (
    SELECT ticker FROM list_entries UNION SELECT emiten FROM sector_map
    UNION SELECT ticker FROM filings UNION SELECT ticker FROM bars
) t
