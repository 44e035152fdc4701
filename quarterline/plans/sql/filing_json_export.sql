SELECT ticker, tahun, triwulan, file_info.file_size AS file_size, n_facts,
       coalesce(sum(length(fact_value)), 0)::BIGINT AS value_chars,
       max(fact_value) FILTER (fact_key = 'ExplanatoryNote_CurrentYtd') AS note, processed_at
FROM filings LEFT JOIN document_facts USING (doc_id)
GROUP BY ALL
