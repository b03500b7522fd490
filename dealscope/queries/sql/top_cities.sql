SELECT city, count(*) AS companies FROM venture_objects WHERE city <> '' GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10
