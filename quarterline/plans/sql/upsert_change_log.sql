WITH old AS (
    SELECT ticker, tahun, triwulan, processed_at,
           coalesce(list(fact_key) FILTER (fact_key IS NOT NULL), []) AS keys
    FROM filings LEFT JOIN document_facts USING (doc_id) GROUP BY ALL
), new AS (
    SELECT ticker, tahun, triwulan, received_at,
           coalesce(list(fact_key) FILTER (fact_key IS NOT NULL), []) AS keys
    FROM versions LEFT JOIN last_facts USING (ticker, tahun, triwulan, received_at)
    WHERE next_at IS NULL GROUP BY ALL
)
SELECT ticker, tahun, triwulan,
       CASE WHEN old.keys IS NULL THEN 'insert' WHEN new.keys IS NULL THEN 'keep'
            ELSE 'replace' END AS action,
       len(old.keys) AS n_facts_before, len(coalesce(new.keys, old.keys)) AS n_facts_after,
       coalesce(len(list_filter(old.keys, lambda k: NOT list_contains(new.keys, k))), 0)
           AS n_facts_dropped,
       coalesce(received_at, processed_at) AS stored_as_of
FROM old FULL JOIN new USING (ticker, tahun, triwulan)
