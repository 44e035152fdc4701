WITH steps AS (
    SELECT *, (lag(version_no) OVER history = version_no - 1
               AND lag(fact_value) OVER history = fact_value) IS NOT TRUE AS starts_run
    FROM last_facts JOIN versions USING (ticker, tahun, triwulan, received_at)
    WINDOW history AS (PARTITION BY ticker, tahun, triwulan, fact_key ORDER BY version_no)
), runs AS (
    SELECT *, sum(starts_run::INT) OVER (
        PARTITION BY ticker, tahun, triwulan, fact_key ORDER BY version_no) AS run_no
    FROM steps
)
SELECT ticker, tahun, triwulan, fact_key, min(received_at) AS valid_from,
       last(next_at ORDER BY version_no) AS valid_to, fact_value, count(*) AS n_versions
FROM runs GROUP BY ticker, tahun, triwulan, fact_key, fact_value, run_no
