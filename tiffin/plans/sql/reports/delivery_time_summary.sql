SELECT * FROM report_summaries WHERE measure = 'delivery_time'
