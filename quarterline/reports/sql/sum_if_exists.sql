WITH terms(concept, source) AS (
    VALUES ('ShortTermLoans', 'borrowings'), ('LongTermLoans', 'borrowings'),
           ('BondsIssued', 'borrowings'), ('DemandDeposits', 'deposits'),
           ('SavingsDeposits', 'deposits'), ('TimeDeposits', 'deposits'),
           ('ClaimReserves', 'reserves'), ('UnearnedPremiums', 'reserves')
)
SELECT ticker, tahun, triwulan,
       sum(number) FILTER (source = 'borrowings') AS borrowings,
       sum(number) FILTER (source = 'deposits') AS deposits,
       sum(number) FILTER (source = 'reserves') AS reserves,
       sum(number) AS funding, count(number) AS n_terms
FROM filings LEFT JOIN (
    SELECT * FROM document_facts JOIN terms ON fact_key = concept || '_CurrentInstant'
) USING (doc_id)
GROUP BY ALL
