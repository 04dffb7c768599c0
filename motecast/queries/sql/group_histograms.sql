-- uses: distribution_groups
WITH scales AS (
    SELECT
        variable,
        class,
        count(*) AS n,
        if(min(value) = max(value), min(value) - 0.5, min(value)) AS low,
        if(min(value) = max(value), 1, max(value) - min(value)) / 30 AS width
    FROM distribution_groups
    GROUP BY variable, class
),
binned AS (
    SELECT variable, class, least(floor((value - low) / width + 1e-9), 29) AS bin, value
    FROM distribution_groups JOIN scales USING (variable, class)
)
SELECT
    variable,
    class AS depasse_seuil_24h,
    bin::INTEGER AS bin,
    low + bin * width AS bin_low,
    low + bin * width + width AS bin_high,
    count(value) AS n_values,
    count(value) / (n * width) AS density
FROM (SELECT *, unnest(range(30)) AS bin FROM scales)
LEFT JOIN binned USING (variable, class, bin)
GROUP BY variable, class, bin, low, width, n
