SELECT id, name, bonus_percent, min_payment_threshold, pulled_ts AS last_pulled_ts
FROM bonus_ranks
QUALIFY pulled_ts = max(pulled_ts) OVER (PARTITION BY id)
