SELECT ticker, tahun, triwulan, received_at, fact_key, count(*) AS n_facts,
       count(DISTINCT tag) AS n_tags, count(DISTINCT fact_name) AS n_names,
       count(DISTINCT fact_value) AS n_values, arg_max(fact_value, pos) AS kept_value,
       count(DISTINCT fact_value) > 1 AS conflicting
FROM element_facts GROUP BY ALL HAVING count(*) > 1
