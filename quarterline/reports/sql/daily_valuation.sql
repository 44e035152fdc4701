SELECT c.ticker, bar_date, close_price, doc_id, tahun, triwulan,
       CASE WHEN shares > 0 THEN close_price * shares END AS market_cap,
       CASE WHEN equity > 0 THEN market_cap / equity END AS price_to_book
FROM closes c LEFT JOIN document_totals d ON d.ticker = c.ticker AND processed_at < bar_date
QUALIFY row_number() OVER (
    PARTITION BY c.ticker, bar_date ORDER BY period DESC, processed_at DESC, doc_id DESC) = 1
