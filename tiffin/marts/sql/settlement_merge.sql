-- uses: settlement_report, staged_settlement_report
SELECT
    * EXCLUDE (run),
    CASE
        WHEN count(*) OVER same_group = 2 THEN 'updated'
        WHEN run = 2 THEN 'inserted'
        ELSE 'retained'
    END AS merge_state
FROM (
    SELECT *, 1 AS run FROM staged_settlement_report UNION ALL SELECT *, 2 FROM settlement_report
)
WINDOW same_group AS (PARTITION BY restaurant_id, restaurant_from, settlement_date)
QUALIFY run = max(run) OVER same_group
