UNPIVOT (
    SELECT ticker, bar_date, open_price AS "Open", high_price AS "High", low_price AS "Low",
           close_price AS "Close", volume::DOUBLE AS "Volume", dividends AS "Dividends",
           stock_splits AS "Stock Splits"
    FROM bars
) ON COLUMNS(* EXCLUDE (ticker, bar_date)) INTO NAME fact_name VALUE amount
