SELECT year(listed_on)::INT AS year, country_code, count(*) AS ipo_count,
       sum(raised_amount)::DECIMAL(34, 4) AS raised_local_sum
FROM (SELECT *, try_strptime(public_at, '%Y-%m-%d') AS listed_on FROM ipos)
JOIN venture_objects ON entity_id = object_id
WHERE strftime(listed_on, '%Y-%m-%d') = public_at AND year(listed_on) BETWEEN 1 AND 9999
GROUP BY ALL
