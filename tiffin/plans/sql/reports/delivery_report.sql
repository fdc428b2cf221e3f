SELECT section, label, value FROM report_sections WHERE measure = 'delivery_time'
UNION ALL
SELECT 'by_hour', hour(timestamp)::VARCHAR, avg(minutes) FROM timed_deliveries GROUP BY ALL
