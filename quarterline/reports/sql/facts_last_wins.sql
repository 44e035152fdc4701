SELECT ticker, tahun, triwulan, received_at, fact_key, fact_name, context_ref, fact_value, pos,
       n_occurrences
FROM last_facts
