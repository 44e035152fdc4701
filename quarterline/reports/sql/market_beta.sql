SELECT ticker, count(*) AS n_days,
       covar_pop(growth, market) / nullif(var_pop(market), 0) AS beta,
       CASE WHEN var_pop(market) > 0 AND var_pop(growth) > 0 THEN corr(growth, market) END
           AS correlation
FROM (
    SELECT *, avg(growth) OVER (PARTITION BY bar_date) AS market
    FROM closes WHERE growth BETWEEN 0.5 AND 2
)
GROUP BY ticker HAVING count(*) >= 20
