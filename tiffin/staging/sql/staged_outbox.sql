-- uses: extract_marks
FROM bonus_outbox WHERE id <= (SELECT mark_id FROM extract_marks WHERE collection = 'outbox')
