SELECT ticker, tahun, triwulan, 'instance.xbrl' AS instance_filename,
       'Taxonomy.xsd' AS taxonomy_filename,
       coalesce(list(struct_pack(fact_key, fact_name, context_ref, fact_value) ORDER BY fact_key)
                FILTER (fact_key IS NOT NULL), []) AS facts,
       count(fact_key) AS n_facts, strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f') AS processed_date
FROM versions LEFT JOIN last_facts USING (ticker, tahun, triwulan, received_at)
WHERE next_at IS NULL
GROUP BY ticker, tahun, triwulan, received_at
