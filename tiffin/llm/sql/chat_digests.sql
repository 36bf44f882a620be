-- All columns but formatted_chars, which depends on the template.
SELECT conv_id, n_turns, sha256(turns) AS turns_sha256,
    length(loss) AS loss_chars, sha256(loss) AS loss_sha256
FROM (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(concat(role, chr(10), said, chr(10)), '' ORDER BY turn, role, said) AS turns,
        string_agg(if(role = 'assistant', said, ''), '' ORDER BY turn, role, said) AS loss
    FROM (SELECT *, coalesce(text, '') AS said FROM conversations)
    GROUP BY conv_id
)
