SELECT investor_id, coalesce(kept_name, investor_name) AS investor_name, deals, kept_name IS NOT NULL AS aliased
FROM $investor_deals
LEFT JOIN (
    SELECT lower(regexp_replace(replace(trim(investor_id, ' '), chr(160), ''), '[\x00-\x1F\x7F]', '', 'g')) AS kept_id,
           min(trim(investor_name, ' ')) AS kept_name
    FROM investor_alias
    WHERE trim(investor_name, ' ') <> ''
    GROUP BY ALL
) ON kept_id = investor_id
