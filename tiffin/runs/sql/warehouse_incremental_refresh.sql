-- uses: settlement_merge
SELECT * EXCLUDE (merge_state) FROM settlement_merge
