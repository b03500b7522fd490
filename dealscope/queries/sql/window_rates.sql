-- Rates over the windows that the panels use: a minute for counters, five for blocks, ten for exchange rates.
WITH chosen AS (
    SELECT *, unnest([
        if(ends_with(metric, '_total') OR starts_with(metric, 'pg_stat_database_'), 60, NULL),
        if(starts_with(metric, 'pg_stat_database_blks_'), 300, NULL),
        if(starts_with(metric, 'fx_rate_usd_'), 600, NULL)
    ]) AS seconds
    FROM $distinct_samples
), windows AS (
    SELECT metric, job, instance, labels, datname, mode, seconds, step, count(*) AS n,
           list(value ORDER BY micros) AS seen, max(micros) - min(micros) AS span,
           min(micros) - (step - seconds * 1000000) AS to_start, step - max(micros) AS to_end
    FROM (SELECT *, (micros // 15000000 + unnest(range(seconds // 15 + 1))) * 15000000 AS step FROM chosen)
    WHERE micros <= step AND micros > step - seconds * 1000000
    GROUP BY metric, job, instance, labels, datname, mode, seconds, step
    HAVING n >= 2
), measured AS (
    SELECT *,
           seen[n] - seen[1] + list_sum([if(seen[i + 1] < seen[i], seen[i], 0) FOR i IN range(1, n)]) AS increase,
           if(10 * to_start * (n - 1) >= 11 * span, span / (n - 1) / 2, to_start) AS head,
           if(10 * to_end * (n - 1) >= 11 * span, span / (n - 1) / 2, to_end) AS tail
    FROM windows
)
SELECT metric, job, instance, labels, datname, mode, seconds, make_timestamp(step) AS t,
       increase * (span + tail + if(increase > 0 AND seen[1] >= 0, least(head, span * seen[1] / increase), head))
           / span / seconds AS value
FROM measured
