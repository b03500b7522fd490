SELECT year(listed_on)::INT AS year, country_code, count(*) AS ipo_count
FROM (
    SELECT object_id, trim(public_at, ' ') AS written,
           try_strptime(written, ['%Y-%m-%d', '%m/%d/%Y', '%Y/%m/%d']) AS listed_on
    FROM ipos
)
JOIN venture_objects ON entity_id = object_id
WHERE written IN (strftime(listed_on, '%Y-%m-%d'), strftime(listed_on, '%m/%d/%Y'), strftime(listed_on, '%Y/%m/%d'))
  AND year(listed_on) BETWEEN 1 AND 9999
GROUP BY ALL
