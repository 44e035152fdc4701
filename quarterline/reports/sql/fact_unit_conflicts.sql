WITH current_elements AS (
    SELECT * FROM unit_elements JOIN periods USING (tahun, triwulan) WHERE ticker <> ''
    QUALIFY received_at = max(received_at) OVER (PARTITION BY ticker, tahun, triwulan)
), current_facts AS (
    SELECT current_elements.*, regexp_replace(tag, '^[^}]*}', '') AS fact_name,
           fact_name || '_' || context_ref AS fact_key,
           regexp_replace(element_text, edges, '', 'g') AS stripped,
           CASE WHEN regexp_full_match(stripped, syntax)
                THEN try_cast(stripped AS DECIMAL(38, 4)) END AS amount
    FROM current_elements, white_space, number_syntax
    WHERE context_ref <> ''
    QUALIFY row_number() OVER (PARTITION BY ticker, tahun, triwulan, fact_key ORDER BY pos DESC) = 1
), units AS (
    SELECT ticker, tahun, triwulan, received_at, unit_id AS unit_ref,
           nullif(regexp_replace(measure, edges, '', 'g'), '')
           || coalesce('/' || nullif(regexp_replace(per_measure, edges, '', 'g'), ''), '') AS unit
    FROM unit_declarations, white_space
    QUALIFY row_number() OVER (
        PARTITION BY ticker, tahun, triwulan, received_at, unit_id ORDER BY pos DESC) = 1
), measured AS (
    SELECT * FROM current_facts
    LEFT JOIN units USING (ticker, tahun, triwulan, received_at, unit_ref)
    WHERE amount IS NOT NULL
), usual AS (
    SELECT fact_name, unit AS usual_unit, count(*) AS n_usual
    FROM measured WHERE unit IS NOT NULL GROUP BY fact_name, unit
    QUALIFY row_number() OVER (PARTITION BY fact_name ORDER BY count(*) DESC, unit) = 1
)
SELECT ticker, tahun, triwulan, fact_key, fact_name, amount, unit_ref, unit, usual_unit, n_usual,
       CASE WHEN unit IS NULL THEN 'no_unit'
            WHEN unit LIKE 'cur:%' AND usual_unit LIKE 'cur:%'
                 AND split_part(unit, '/', 1) <> split_part(usual_unit, '/', 1)
            THEN 'other_currency' ELSE 'other_unit' END AS conflict_kind
FROM measured JOIN usual USING (fact_name)
WHERE unit IS DISTINCT FROM usual_unit
