WITH calendar AS (
    SELECT bar_date, row_number() OVER (ORDER BY bar_date) AS day_no
    FROM (SELECT DISTINCT bar_date FROM bars)
), missing AS (
    SELECT ticker, bar_date, day_no
    FROM (SELECT ticker, min(bar_date) AS first FROM bars GROUP BY ticker)
    JOIN calendar ON bar_date > first
    ANTI JOIN bars USING (ticker, bar_date)
)
SELECT ticker, min(bar_date) AS from_date, max(bar_date) AS to_date, count(*) AS n_missing,
       max(bar_date) = (SELECT max(bar_date) FROM calendar) AS ongoing
FROM (
    SELECT *, day_no - row_number() OVER (PARTITION BY ticker ORDER BY day_no) AS run FROM missing
)
GROUP BY ticker, run
