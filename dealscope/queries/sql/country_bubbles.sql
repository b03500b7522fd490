SELECT year, country, deals, avg_raised,
       least(raised, quantile_cont(raised, 0.95) OVER ()) AS size_val,
       2 * quantile_cont(raised, 0.95) OVER () / 14400 AS size_ref,
       log10(quantile_cont(deals, 0.05) OVER ()) AS x_lo, log10(quantile_cont(deals, 0.98) OVER ()) AS x_hi,
       log10(quantile_cont(avg_raised, 0.05) OVER ()) AS y_lo, log10(quantile_cont(avg_raised, 0.98) OVER ()) AS y_hi
FROM (
    SELECT year, country, greatest(deals, 1) AS deals, greatest(avg_raised, 1) AS avg_raised,
           raised_usd::DOUBLE AS raised
    FROM $top_countries_per_year
)
