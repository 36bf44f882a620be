-- uses: document_versions
SELECT object_id AS user_id, update_ts, doc ->> '/name' AS user_name, doc ->> '/login' AS user_login
FROM document_versions
WHERE collection = 'users'
