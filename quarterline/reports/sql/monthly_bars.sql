SELECT ticker, strftime(bar_date, '%m_%Y') AS month_label,
       arg_min(open_price, bar_date) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, arg_max(close_price, bar_date) AS close_price,
       coalesce(sum(volume) FILTER (volume > 0), 0)::BIGINT AS volume,
       coalesce(sum(dividends) FILTER (isfinite(dividends) AND dividends > 0), 0) AS dividends,
       count(*) AS n_days
FROM bars WHERE priced GROUP BY ALL
