WITH amounts AS (
    SELECT raised_amount_usd AS amount FROM $series_a_amounts
), span AS (
    SELECT coalesce(min(amount) - if(min(amount) = max(amount), 0.5, 0), 0) AS lo,
           coalesce(max(amount) + if(min(amount) = max(amount), 0.5, 0), 1) AS hi
    FROM amounts
)
SELECT bin::INT AS bin, lo + (bin - 1) * (hi - lo) / 30 AS bin_start, lo + bin * (hi - lo) / 30 AS bin_end,
       (
           SELECT count(*) FROM amounts
           WHERE 30 * (amount - lo) >= (bin - 1) * (hi - lo) AND (30 * (amount - lo) < bin * (hi - lo) OR bin = 30)
       ) AS rounds
FROM (SELECT lo, hi, unnest(range(1, 31)) AS bin FROM span)
