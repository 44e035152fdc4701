WITH RECURSIVE paths AS (
    SELECT parent_name AS concept, child_name AS term, weight, [parent_name] AS above
    FROM concept_links
    UNION ALL
    SELECT concept, child_name, paths.weight * concept_links.weight, list_append(above, term)
    FROM paths JOIN concept_links ON parent_name = term
    WHERE NOT list_contains(above, term)
), reported AS (
    SELECT ticker, tahun, triwulan, regexp_replace(fact_key, '_Current(Instant|Ytd)$', '') AS name,
           first(number ORDER BY ends_with(fact_key, 'Ytd')) AS amount
    FROM filing_facts
    WHERE regexp_matches(fact_key, '_Current(Instant|Ytd)$') AND number IS NOT NULL
    GROUP BY ALL
), computed AS (
    SELECT ticker, tahun, triwulan, concept AS name, sum(weight * amount) AS computed_amount
    FROM paths JOIN reported ON name = term
    WHERE term NOT IN (SELECT parent_name FROM concept_links)
      AND concept NOT IN (SELECT concept FROM paths WHERE list_contains(above, term))
    GROUP BY ALL
)
SELECT ticker, tahun, triwulan, name AS concept, computed_amount, amount AS reported_amount,
       amount - computed_amount AS difference
FROM computed LEFT JOIN reported USING (ticker, tahun, triwulan, name)
