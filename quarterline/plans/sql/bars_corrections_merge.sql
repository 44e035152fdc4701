WITH source AS (
    SELECT * FROM usable_downloads WHERE isfinite(close_price) AND close_price > 0
    QUALIFY row_number() OVER (
        PARTITION BY ticker, bar_date ORDER BY fetched_at DESC, download_id DESC) = 1
), actions AS (
    SELECT ticker, bar_date,
           CASE WHEN b.bar_id IS NULL THEN 'insert'
                WHEN fetched_at > stored_at AND (
                    b.volume IS DISTINCT FROM s.volume OR isfinite(b.close_price) IS NOT TRUE
                    OR abs(b.close_price - s.close_price) > s.close_price / 1e6) THEN 'update'
                ELSE 'keep' END AS action
    FROM bars b FULL JOIN source s USING (ticker, bar_date)
)
SELECT ticker, bar_date, action, open_price, high_price, low_price, close_price, volume
FROM actions JOIN bars USING (ticker, bar_date) WHERE action = 'keep'
UNION ALL
SELECT ticker, bar_date, action, open_price, high_price, low_price, close_price, volume
FROM actions JOIN source USING (ticker, bar_date) WHERE action <> 'keep'
