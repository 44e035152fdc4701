SELECT modified_at::DATE AS arrival_date, p.tahun, p.triwulan,
       strftime(modified_at, '%m_%Y') AS month_label,
       strftime(modified_at, '%Y-%m-%dT00:00:00') AS iso_date, count(*) AS n_files,
       count(*) FILTER (f.period <> p.period) AS n_other_period
FROM files f JOIN periods p ON p.period_end = date_trunc('quarter', modified_at)::DATE - 1
GROUP BY ALL
