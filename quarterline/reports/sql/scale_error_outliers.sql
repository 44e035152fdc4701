WITH histories AS (
    SELECT *, list_sort(list(abs(number)) OVER (PARTITION BY ticker, fact_key)) AS sizes
    FROM filing_facts WHERE ends_with(fact_key, '_CurrentInstant') AND number <> 0
),
middles AS (
    SELECT *, sizes[(len(sizes) + 1) // 2] AS low, sizes[len(sizes) // 2 + 1] AS high
    FROM histories WHERE len(sizes) >= 5
)
SELECT ticker, tahun, triwulan, fact_key, number AS amount,
       (low::DOUBLE + high::DOUBLE) / 2 AS typical,
       CASE WHEN try(abs(number) >= 50 * (low + high)) THEN 'too_large'
            WHEN try(200 * abs(number) <= low + high) THEN 'too_small' END AS direction
FROM middles WHERE direction IS NOT NULL
