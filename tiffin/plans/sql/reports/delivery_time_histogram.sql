SELECT * FROM report_histograms WHERE measure = 'delivery_time'
