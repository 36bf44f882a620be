-- uses: extract_marks
FROM order_docs WHERE update_ts <= (SELECT mark_ts FROM extract_marks WHERE collection = 'orders')
