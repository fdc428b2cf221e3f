SELECT * FROM report_sections WHERE measure LIKE '%Rating'
UNION ALL
SELECT x, 'correlation', y, r FROM rating_matrix
