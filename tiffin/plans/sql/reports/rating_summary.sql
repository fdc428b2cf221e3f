SELECT * FROM report_summaries WHERE measure LIKE '%Rating'
