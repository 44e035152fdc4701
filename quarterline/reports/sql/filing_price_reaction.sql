WITH spans AS (
    SELECT ticker, tahun, triwulan, event_date,
           max(bar_date) FILTER (bar_date BETWEEN event_date - 7 AND event_date - 1) AS base_date,
           max(bar_date) FILTER (bar_date BETWEEN event_date AND event_date + 7) AS end_date
    FROM (SELECT ticker, tahun, triwulan, min(processed_at)::DATE AS event_date
          FROM documents GROUP BY ALL)
    JOIN closes USING (ticker)
    GROUP BY ALL
)
SELECT s.*, count(*) AS n_bars,
       arg_max(close_price, bar_date) / arg_min(previous_close, bar_date) * product(split)
           AS price_factor
FROM spans s JOIN closes c ON c.ticker = s.ticker AND bar_date > base_date AND bar_date <= end_date
GROUP BY ALL
