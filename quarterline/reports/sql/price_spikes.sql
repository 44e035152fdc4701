SELECT ticker, bar_date, CASE WHEN level > usual THEN 'up' ELSE 'down' END AS direction,
       close_price, sqrt(earlier * later) / shares AS expected_close
FROM (
    SELECT *, lag(level) OVER days AS earlier, lead(level) OVER days AS later,
           median(level) OVER (days ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS usual
    FROM (
        SELECT *, product(split) OVER (PARTITION BY ticker ORDER BY bar_date) AS shares,
               close_price * shares AS level
        FROM closes
    )
    WINDOW days AS (PARTITION BY ticker ORDER BY bar_date)
)
WHERE later BETWEEN earlier / 2 AND earlier * 2
  AND (level > 2 * greatest(earlier, later, usual) OR level < least(earlier, later, usual) / 2)
