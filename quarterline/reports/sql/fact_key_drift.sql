WITH sizes AS (SELECT tahun, triwulan, quarter_no, count(*) AS n FROM filings GROUP BY ALL)
SELECT now.tahun, now.triwulan, fact_key,
       count(*) FILTER (f.quarter_no = before.quarter_no) AS n_before,
       count(*) FILTER (f.quarter_no = now.quarter_no) AS n_now,
       n_before / before.n AS share_before, n_now / now.n AS share_now,
       CASE WHEN n_before = 0 THEN 'new' WHEN n_now = 0 THEN 'dropped'
            ELSE 'kept' END AS change_kind
FROM sizes now
JOIN sizes before ON before.quarter_no = now.quarter_no - 1
JOIN filing_facts f ON f.quarter_no BETWEEN before.quarter_no AND now.quarter_no
GROUP BY now.tahun, now.triwulan, fact_key, before.n, now.n
