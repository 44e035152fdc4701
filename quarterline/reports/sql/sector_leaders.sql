WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY period, sector ORDER BY assets DESC, ticker) AS place,
           assets / sum(assets) OVER (PARTITION BY period, sector) AS asset_share
    FROM filings WHERE assets > 0
)
SELECT r.tahun, r.triwulan, r.sector, r.place, r.ticker AS emiten, r.assets AS total_assets,
       r.asset_share, p.place AS previous_place
FROM ranked r LEFT JOIN ranked p ON p.ticker = r.ticker AND p.quarter_no = r.quarter_no - 1
WHERE r.place <= 10
