WITH figures AS (
    SELECT measure, count(*) AS n, min(x) AS lo, max(x) - min(x) AS span,
           quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
    FROM report_values
    GROUP BY measure
), shapes AS (
    SELECT *, CASE
        WHEN span = 0 THEN 1
        WHEN iqr = 0 THEN ceil(log2(n) + 1)
        ELSE ceil(greatest(log2(n) + 1, span * pow(n, 1 / 3) / (2 * iqr)))
    END::BIGINT AS k
    FROM figures
), counted AS (
    SELECT measure, if(span = 0, 0, least(k - 1, floor((x - lo) * k / span)))::BIGINT AS bin,
           count(*) AS value_count
    FROM report_values JOIN shapes USING (measure)
    GROUP BY ALL
)
SELECT measure, bin, lo + bin * span / k AS bin_start, lo + (bin + 1) * span / k AS bin_end,
       coalesce(value_count, 0) AS value_count
FROM (SELECT *, unnest(range(k)) AS bin FROM shapes)
LEFT JOIN counted USING (measure, bin)
