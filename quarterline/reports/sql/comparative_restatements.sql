WITH comparatives AS (
    SELECT *, quarter_no - 4 AS first_quarter, fact_key[1:-9] || 'CurrentYtd' AS first_key
    FROM filing_facts WHERE ends_with(fact_key, '_PriorYtd')
    UNION ALL
    SELECT *, quarter_no - quarter, fact_key[1:-20] || 'CurrentInstant'
    FROM filing_facts WHERE ends_with(fact_key, '_PriorYearEndInstant')
)
SELECT c.ticker, c.tahun, c.triwulan, c.fact_key, o.period AS original_period,
       o.number AS original_amount, c.number AS restated_amount, c.number - o.number AS difference
FROM comparatives c
JOIN filing_facts o ON (o.ticker, o.quarter_no, o.fact_key) = (c.ticker, first_quarter, first_key)
WHERE c.number <> o.number
