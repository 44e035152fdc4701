SELECT bar_date, count(*) AS n_bars,
       count(*) FILTER (f.fetched_at::DATE > bar_date) AS n_late,
       count(*) FILTER (f.download_id <> l.download_id) AS n_refetched,
       count(*) FILTER (
           (f.open_price, f.high_price, f.low_price, f.close_price, f.volume) IS DISTINCT FROM
           (l.open_price, l.high_price, l.low_price, l.close_price, l.volume)) AS n_revised
FROM (
    SELECT * FROM usable_downloads
    QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY fetched_at, download_id) = 1
) f JOIN last_downloads l USING (ticker, bar_date)
GROUP BY bar_date
