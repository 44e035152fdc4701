SELECT bar_date, side,
       row_number() OVER (
           PARTITION BY bar_date, side
           ORDER BY CASE WHEN side = 'gainer' THEN growth END DESC, growth, ticker) AS place,
       ticker, close_price, growth
FROM (SELECT *, CASE WHEN growth > 1 THEN 'gainer' WHEN growth < 1 THEN 'loser' END AS side
      FROM closes)
WHERE side IS NOT NULL
QUALIFY place <= 10
