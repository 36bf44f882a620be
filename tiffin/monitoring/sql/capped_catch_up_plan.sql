-- uses: waiting_changes
WITH RECURSIVE
    counted AS (
        SELECT
            collection, position, update_ts,
            count(*) OVER (PARTITION BY collection ORDER BY update_ts) AS through,
            count(*) OVER (PARTITION BY collection) AS total
        FROM waiting_changes
    ),
    runs(collection, run_no, from_mark, to_mark, changes, taken) AS (
        SELECT collection, 0::BIGINT, mark_ts, mark_ts, 0::BIGINT, 0::BIGINT FROM extract_marks
        UNION ALL
        SELECT collection, run_no + 1, to_mark, update_ts, through - taken, through
        FROM runs JOIN counted USING (collection)
        WHERE taken < total AND position = least(taken + 1000, total)
    )
SELECT * EXCLUDE (taken) FROM runs WHERE run_no > 0
