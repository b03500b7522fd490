SELECT if(name <> '', name, buying.id) AS buyer, count(*) AS deals
FROM acquisitions
JOIN venture_objects buying ON buying.id = acquiring_object_id
WHERE acquired_object_id IN (SELECT id FROM venture_objects)
GROUP BY ALL
ORDER BY deals DESC, buyer
LIMIT 10
