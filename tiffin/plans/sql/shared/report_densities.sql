WITH grid AS (
    SELECT measure, point_no::INTEGER AS point_no, stddev * pow(value_count, -0.2) AS h,
           minimum + point_no * (maximum - minimum) / 199 AS point
    FROM (SELECT *, unnest(range(200)) AS point_no FROM report_summaries WHERE minimum < maximum)
), curves AS (
    SELECT measure, point_no, point,
           avg(exp(-pow((point - x) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM grid JOIN report_values USING (measure)
    GROUP BY ALL
)
SELECT measure, point_no, point AS x, if(height < 1e-12, 0, height) AS density FROM curves
