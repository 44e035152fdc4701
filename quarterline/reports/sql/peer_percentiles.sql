SELECT ticker, tahun, triwulan, sector, net_margin, count(*) OVER peers AS n_peers,
       percent_rank() OVER (PARTITION BY period, sector ORDER BY net_margin) AS peer_percentile,
       median(net_margin) OVER peers AS peer_median
FROM (
    SELECT *, profit::VARCHAR::DOUBLE / revenue::VARCHAR::DOUBLE AS net_margin
    FROM filings WHERE profit IS NOT NULL AND revenue > 0
)
WINDOW peers AS (PARTITION BY period, sector)
