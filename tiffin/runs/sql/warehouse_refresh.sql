-- uses: settlement_report
FROM settlement_report
