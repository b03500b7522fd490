WITH labelled AS (
    SELECT lower(regexp_replace(replace(trim(id, ' '), chr(160), ''), '[\x00-\x1F\x7F]', '', 'g')) AS full_id,
           trim(entity_id, ' ') AS bare_id,
           [trim(choice, ' ') FOR choice IN [name, permalink, normalized_name, domain]
            IF trim(choice, ' ') <> ''][1] AS label
    FROM venture_objects
), investors AS (
    SELECT investor_id, split_part(investor_id, ':', 2) AS digits, count(*) AS deals
    FROM $normalised_investments
    GROUP BY ALL
)
SELECT investor_id,
       coalesce(
           (SELECT min(label) FROM labelled WHERE full_id = investor_id),
           (SELECT min(label) FROM labelled WHERE bare_id = digits AND investor_id IS NOT NULL),
           MAP {'f': 'Financial org ', 'c': 'Company ', 'p': 'Person '}[investor_id[1]] || digits,
           investor_id
       ) AS investor_name,
       deals
FROM investors
