-- Summary, histogram and density of every measure in the shape of a flat report.
SELECT measure, 'summary' AS section,
       unnest(['count', 'mean', 'stddev', 'min', '25%', '50%', '75%', 'max']) AS label,
       unnest([value_count, mean, stddev, minimum, p25, p50, p75, maximum]) AS value
FROM report_summaries
UNION ALL SELECT measure, 'histogram', bin::VARCHAR, value_count FROM report_histograms
UNION ALL SELECT measure, 'density', point_no::VARCHAR, density FROM report_densities
