WITH verbatim AS (
    SELECT * FROM element_facts WHERE element_text IS NOT NULL
    QUALIFY pos = max(pos) OVER (PARTITION BY ticker, tahun, triwulan, received_at, fact_key)
)
SELECT ticker, tahun, triwulan, received_at, fact_key, v.element_text AS old_value,
       l.fact_value AS new_value,
       CASE WHEN v.pos IS NULL THEN 'missing_in_old' WHEN v.pos <> l.pos THEN 'earlier_fact'
            ELSE 'white_space' END AS reason
FROM last_facts l LEFT JOIN verbatim v USING (ticker, tahun, triwulan, received_at, fact_key)
WHERE v.element_text IS DISTINCT FROM l.fact_value
