SELECT * FROM report_summaries WHERE measure = 'totalAmount'
