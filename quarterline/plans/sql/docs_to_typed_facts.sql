SELECT ticker, tahun, triwulan, fact_key, fact_name, context_ref, fact_value,
       CASE WHEN coalesce(stripped, '') = '' THEN 'empty'
            WHEN NOT is_numeric THEN 'text'
            WHEN number IS NULL THEN 'too_large'
            ELSE 'number' END AS value_kind,
       number AS value_num
FROM filing_facts
