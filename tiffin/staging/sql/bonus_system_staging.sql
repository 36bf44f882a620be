-- uses: bonus_ranks_mirror, bonus_users_mirror, outbox_events
SELECT 'ranks' AS target, * EXCLUDE (last_pulled_ts) FROM bonus_ranks_mirror
UNION ALL BY NAME
SELECT 'users' AS target, id, order_user_id FROM bonus_users_mirror
UNION ALL BY NAME
SELECT 'events' AS target, * EXCLUDE (doc), max(id) OVER () AS mark FROM outbox_events
