SELECT fact_key, count(*) AS n_filings, count(DISTINCT ticker) AS n_tickers,
       count(number) AS n_numbers, count(*) FILTER (coalesce(stripped, '') = '') AS n_empty,
       count(*) FILTER (stripped <> '' AND number IS NULL) AS n_text,
       min(number) AS min_number, max(number) AS max_number,
       max(length(coalesce(fact_value, ''))) AS max_chars,
       min(period) AS first_period, max(period) AS last_period
FROM filing_facts GROUP BY fact_key
