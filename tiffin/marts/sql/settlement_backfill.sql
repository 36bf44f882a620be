-- uses: settlement_report, staged_settlement_report
FROM settlement_report WHERE settlement_date BETWEEN '2024-01-15' AND '2024-01-28'
UNION ALL
FROM staged_settlement_report WHERE settlement_date NOT BETWEEN '2024-01-15' AND '2024-01-28'
