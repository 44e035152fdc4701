WITH flows AS (
    SELECT * FROM filing_facts WHERE ends_with(fact_key, '_CurrentYtd') AND number IS NOT NULL
)
SELECT f.ticker, f.tahun, f.triwulan, f.fact_key, f.number AS ytd_amount,
       CASE WHEN f.quarter = 1 THEN f.number ELSE f.number - p.number END AS quarter_amount,
       CASE WHEN f.quarter = 4 THEN f.number ELSE f.number + y.number - a.number END
           AS trailing_amount
FROM flows f
LEFT JOIN flows p ON p.ticker = f.ticker AND p.fact_key = f.fact_key
    AND p.quarter_no = f.quarter_no - 1
LEFT JOIN flows y ON y.ticker = f.ticker AND y.fact_key = f.fact_key
    AND y.quarter_no = f.quarter_no - f.quarter
LEFT JOIN flows a ON a.ticker = f.ticker AND a.fact_key = f.fact_key
    AND a.quarter_no = f.quarter_no - 4
