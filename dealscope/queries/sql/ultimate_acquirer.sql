WITH RECURSIVE owners AS (
    SELECT lower(regexp_replace(replace(trim(acquired_object_id, ' '), chr(160), ''), '[\x00-\x1F\x7F]', '', 'g'))
               AS target,
           lower(regexp_replace(replace(trim(acquiring_object_id, ' '), chr(160), ''), '[\x00-\x1F\x7F]', '', 'g'))
               AS owner
    FROM acquisitions
    WHERE target <> '' AND owner <> '' AND target <> owner
    QUALIFY row_number() OVER (PARTITION BY target ORDER BY acquired_at DESC NULLS LAST, id DESC) = 1
), held AS (
    SELECT target, owner AS ultimate_owner, 1 AS hops FROM owners WHERE owner NOT IN (SELECT target FROM owners)
    UNION ALL
    SELECT owners.target, ultimate_owner, hops + 1 FROM held JOIN owners ON owners.owner = held.target
)
SELECT target, owner, ultimate_owner, hops FROM owners LEFT JOIN held USING (target)
