SELECT ticker AS emiten, tahun, triwulan,
       max(number) FILTER (fact_key = 'LoansGross_CurrentInstant') AS loans,
       sum(number) FILTER (
           regexp_full_match(fact_key, '(Demand|Savings|Time)Deposits_CurrentInstant')) AS deposits,
       max(number) FILTER (fact_key = 'InterestIncome_CurrentYtd')
           - max(number) FILTER (fact_key = 'InterestExpense_CurrentYtd') AS net_interest,
       CASE WHEN deposits > 0 THEN loans / deposits END AS loan_to_deposit,
       CASE WHEN loans > 0
            THEN max(number) FILTER (fact_key = 'LoanLossAllowance_CurrentInstant') / loans
       END AS allowance_ratio
FROM filings LEFT JOIN document_facts USING (doc_id)
WHERE sector = 'banks'
GROUP BY ticker, tahun, triwulan
