-- Where each extract resumes.
-- uses: current_marks
SELECT workflow_key AS collection, mark_ts, mark_id FROM current_marks WHERE layer = 'staging'
