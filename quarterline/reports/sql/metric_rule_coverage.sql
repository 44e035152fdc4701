SELECT r.sector, r.metric, r.fact_key, count(f.doc_id) AS n_filings,
       count(d.fact_key) AS n_present, count(number) AS n_numbers,
       count(number) / nullif(count(f.doc_id), 0) AS coverage
FROM (SELECT DISTINCT * FROM metric_rules) r
LEFT JOIN filings f ON f.sector = r.sector
LEFT JOIN document_facts d ON d.doc_id = f.doc_id AND d.fact_key = r.fact_key
GROUP BY ALL
