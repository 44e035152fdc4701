WITH facts AS (
    SELECT * FROM last_facts JOIN versions USING (ticker, tahun, triwulan, received_at)
), new AS (
    SELECT ticker, tahun, triwulan, received_at, previous_at, fact_key, fact_value, number
    FROM facts WHERE previous_at IS NOT NULL
), old AS (
    SELECT ticker, tahun, triwulan, next_at AS received_at, facts.received_at AS previous_at,
           fact_key, fact_value, number
    FROM facts WHERE next_at IS NOT NULL
)
SELECT ticker, tahun, triwulan, received_at, fact_key, previous_at,
       CASE WHEN old.fact_value IS NULL THEN 'added' WHEN new.fact_value IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       old.fact_value AS old_value, new.fact_value AS new_value,
       new.number - old.number AS difference
FROM old FULL JOIN new USING (ticker, tahun, triwulan, received_at, previous_at, fact_key)
WHERE coalesce(old.number <> new.number, old.fact_value IS DISTINCT FROM new.fact_value)
