SELECT * EXCLUDE (value), max(value) AS value FROM $usable_samples GROUP BY ALL
