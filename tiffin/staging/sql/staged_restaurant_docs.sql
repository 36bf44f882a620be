-- uses: extract_marks
FROM restaurant_docs
WHERE update_ts <= (SELECT mark_ts FROM extract_marks WHERE collection = 'restaurants')
