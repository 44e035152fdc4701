SELECT a.ticker AS emiten, a.tahun, a.triwulan, a.metric, a.sector, a.amount,
       b.amount AS year_ago_amount,
       CASE WHEN b.amount > 0 THEN (a.amount - b.amount) / b.amount END AS growth
FROM amounts a
LEFT JOIN amounts b ON b.ticker = a.ticker AND b.metric = a.metric
    AND b.quarter_no = a.quarter_no - 4
