SELECT measure, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS minimum, quantile_disc(x, 0.25) AS p25, quantile_disc(x, 0.5) AS p50,
       quantile_disc(x, 0.75) AS p75, max(x) AS maximum
FROM unnest(['totalAmount', 'delivery_time', 'foodRating', 'deliveryRating', 'overallRating'])
    m(measure)
LEFT JOIN report_values USING (measure)
GROUP BY measure
