SELECT bar_id, 'no_day' AS rule_name, ticker FROM stored WHERE bar_date IS NULL
UNION ALL
SELECT bar_id, 'bad_price', ticker FROM stored WHERE NOT priced
UNION ALL
SELECT bar_id, 'bad_range', ticker FROM stored
WHERE priced AND (high_price < greatest(open_price, low_price, close_price)
                  OR low_price > least(open_price, high_price, close_price))
UNION ALL
SELECT bar_id, 'bad_volume', ticker FROM stored WHERE volume IS NULL OR volume < 0
UNION ALL
SELECT bar_id, 'superseded', ticker FROM stored WHERE bar_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY stored_at DESC, bar_id DESC) > 1
