-- Named subqueries that the statements share. DuckDB evaluates only those that a statement uses.
WITH
white_space AS (SELECT '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$' AS edges),
number_syntax AS (SELECT '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' AS syntax),
periods AS (
    SELECT year::VARCHAR AS tahun, 'TW' || quarter AS triwulan,
           year * 4 + quarter - 1 AS quarter_no, quarter, year || 'TW' || quarter AS period,
           last_day(make_date(year, quarter * 3, 1)) AS period_end
    FROM range(1900, 2100) years(year), range(1, 5) quarters(quarter)
),

list_entries AS (
    SELECT headed, list_name, line_no, regexp_replace(field, edges, '', 'g') AS ticker
    FROM (
        SELECT *, CASE WHEN line LIKE '"%' THEN split_part(line, '"', 2)
                       ELSE split_part(line, ',', 1) END AS field
        FROM (SELECT *, regexp_replace(line_text, '^\x{FEFF}', '') AS line FROM ticker_lines)
    ), white_space
    WHERE (line_no > 1 OR NOT headed) AND ticker <> ''
),
headed_tickers AS (SELECT DISTINCT ticker FROM list_entries WHERE headed),
special_sectors AS (
    SELECT emiten AS ticker, sector FROM sector_map
    WHERE sector IN ('banks', 'financing', 'investment', 'insurance')
),

files AS (
    SELECT a.* EXCLUDE (parts), parts[-1] AS file_name,
           CASE WHEN p.tahun IS NOT NULL THEN parts[-2] END AS ticker, p.*
    FROM (SELECT *, string_split(file_path, '/') AS parts FROM filing_archives) a
    LEFT JOIN periods p ON p.tahun = parts[-4] AND p.triwulan = parts[-3] AND parts[-2] <> ''
),

documents AS (
    SELECT * REPLACE (coalesce(sector, 'non_special') AS sector)
    FROM filing_docs JOIN periods USING (tahun, triwulan) LEFT JOIN special_sectors USING (ticker)
    WHERE ticker <> ''
),
document_facts AS (
    SELECT doc_id, unnest(fact), regexp_replace(fact.fact_value, edges, '', 'g') AS stripped,
           regexp_full_match(stripped, syntax) AS is_numeric,
           CASE WHEN is_numeric THEN try_cast(stripped AS DECIMAL(38, 4)) END AS number
    FROM (
        SELECT doc_id, unnest(facts) AS fact, generate_subscripts(facts, 1) AS place FROM documents
    ), white_space, number_syntax
    WHERE fact.fact_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id, fact.fact_key ORDER BY place DESC) = 1
),
document_totals AS (
    SELECT d.* EXCLUDE (facts), t.* EXCLUDE (doc_id) REPLACE (coalesce(n_facts, 0) AS n_facts)
    FROM documents d LEFT JOIN (
        SELECT doc_id, count(*) AS n_facts,
               max(number) FILTER (fact_key = 'TotalAssets_CurrentInstant') AS assets,
               max(number) FILTER (fact_key = 'TotalLiabilities_CurrentInstant') AS liabilities,
               max(number) FILTER (fact_key = 'TotalEquity_CurrentInstant') AS equity,
               max(number) FILTER (fact_key = 'SharesOutstanding_CurrentInstant') AS shares,
               max(number) FILTER (fact_key = 'TotalRevenue_CurrentYtd') AS revenue,
               max(number) FILTER (fact_key = 'NetProfit_CurrentYtd') AS profit
        FROM document_facts GROUP BY doc_id
    ) t USING (doc_id)
),
filings AS (
    SELECT * FROM document_totals
    QUALIFY row_number() OVER (
        PARTITION BY ticker, tahun, triwulan ORDER BY processed_at DESC, doc_id DESC) = 1
),
filing_facts AS (SELECT * FROM filings JOIN document_facts USING (doc_id)),
amounts AS (
    SELECT ticker, tahun, triwulan, quarter_no, sector, metric, sum(number) AS amount
    FROM filing_facts JOIN (SELECT DISTINCT * FROM metric_rules) USING (sector, fact_key)
    GROUP BY ALL HAVING amount IS NOT NULL
),

elements AS (
    SELECT DISTINCT * FROM xbrl_elements JOIN periods USING (tahun, triwulan) WHERE ticker <> ''
),
versions AS (
    SELECT *, row_number() OVER filing AS version_no, lag(received_at) OVER filing AS previous_at,
           lead(received_at) OVER filing AS next_at
    FROM (SELECT DISTINCT ticker, tahun, triwulan, received_at FROM elements)
    WINDOW filing AS (PARTITION BY ticker, tahun, triwulan ORDER BY received_at)
),
element_facts AS (
    SELECT elements.*, regexp_replace(tag, '^[^}]*}', '') AS fact_name,
           fact_name || '_' || context_ref AS fact_key,
           regexp_replace(coalesce(element_text, ''), edges, '', 'g') AS fact_value,
           CASE WHEN regexp_full_match(fact_value, syntax)
                THEN try_cast(fact_value AS DECIMAL(38, 4)) END AS number
    FROM elements, white_space, number_syntax
    WHERE context_ref <> ''
),
last_facts AS (
    SELECT *, count(*) OVER same_key AS n_occurrences FROM element_facts
    WINDOW same_key AS (PARTITION BY ticker, tahun, triwulan, received_at, fact_key)
    QUALIFY pos = max(pos) OVER same_key
),

stored AS (
    SELECT bar_id, ticker, stored_at,
           CASE WHEN regexp_matches(s.bar_date, '^(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(s.bar_date[1:10] AS DATE) END AS bar_date,
           open_price::DOUBLE AS open_price, high_price::DOUBLE AS high_price,
           low_price::DOUBLE AS low_price, close_price::DOUBLE AS close_price,
           volume::BIGINT AS volume, dividends::DOUBLE AS dividends,
           stock_splits::DOUBLE AS stock_splits,
           len(list_filter([s.open_price, s.high_price, s.low_price, s.close_price],
                           lambda p: isfinite(p) AND p > 0)) = 4 AS priced
    FROM stored_bars s
),
bars AS (
    SELECT * FROM stored WHERE bar_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, bar_date ORDER BY stored_at DESC, bar_id DESC) = 1
),
closes AS (
    SELECT ticker, bar_date, close_price,
           CASE WHEN isfinite(stock_splits) AND stock_splits > 0 THEN stock_splits
                ELSE 1 END AS split,
           CASE WHEN isfinite(dividends) AND dividends > 0 THEN dividends ELSE 0 END AS dividend,
           row_number() OVER days AS bar_no, lag(bar_date) OVER days AS previous_date,
           lag(close_price) OVER days AS previous_close,
           close_price * split / previous_close AS growth
    FROM bars WHERE isfinite(close_price) AND close_price > 0
    WINDOW days AS (PARTITION BY ticker ORDER BY bar_date)
),
downloads AS (
    SELECT DISTINCT * REPLACE (coalesce(dividends, 0) AS dividends,
                               coalesce(stock_splits, 0) AS stock_splits),
           CASE WHEN symbol LIKE '_%.JK' THEN symbol[1:-4] END AS ticker
    FROM bar_downloads
),
usable_downloads AS (
    SELECT * FROM downloads WHERE ticker IS NOT NULL AND bar_date IS NOT NULL AND volume IS NOT NULL
),
last_downloads AS (
    SELECT * FROM usable_downloads
    QUALIFY row_number() OVER (
        PARTITION BY ticker, bar_date ORDER BY fetched_at DESC, download_id DESC) = 1
),
trades AS (
    SELECT DISTINCT *, traded_at::DATE AS trade_date FROM trade_ticks
    WHERE isfinite(price) AND price > 0 AND quantity > 0
)
