SELECT funding_round_id,
       lower(regexp_replace(replace(trim(investor_object_id, ' '), chr(160), ''), '[\x00-\x1F\x7F]', '', 'g'))
           AS investor_id
FROM investments
