WITH published AS (
    SELECT ticker, tahun, triwulan, coalesce(sector, 'non_special') AS sector,
           max(received_at) FILTER (received_at < TIMESTAMP '2025-05-02') AS old_at,
           max(received_at) AS new_at
    FROM versions LEFT JOIN special_sectors USING (ticker) GROUP BY ALL
)
SELECT ticker AS emiten, tahun, triwulan, metric, sector,
       sum(number) FILTER (f.received_at = old_at) AS old_amount,
       sum(number) FILTER (f.received_at = new_at) AS new_amount, new_at AS received_at
FROM published JOIN last_facts f USING (ticker, tahun, triwulan)
JOIN (SELECT DISTINCT * FROM metric_rules) USING (sector, fact_key)
GROUP BY ALL HAVING old_amount IS DISTINCT FROM new_amount
