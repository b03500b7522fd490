-- The exact columns of language_model_scores: token counts and the add-0.1 unigram score.
WITH texts AS (
    SELECT
        doc_id,
        -- CRC-32 of the id's digits: each byte is mixed in and followed by eight shifts (the entries of -1).
        xor(list_reduce(
            flatten([[4294967295], flatten([
                [ascii(digit)::BIGINT, -1, -1, -1, -1, -1, -1, -1, -1] FOR digit IN string_split(doc_id::VARCHAR, '')
            ])]),
            lambda crc, step: IF(step >= 0, xor(crc, step), xor(crc >> 1, (crc & 1) * 3988292384))
        ), 4294967295) % 10 = 0 AS held_out,
        list_append(regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ), '') AS tokens
    FROM documents
),
tokens AS (SELECT doc_id, held_out, unnest(tokens) AS token FROM texts),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(n) AS n_known,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(n, 0) + 0.1) / (SELECT coalesce(sum(n), 0) + 0.1 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens
LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
