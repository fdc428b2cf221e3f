SELECT * FROM report_histograms WHERE measure = 'totalAmount'
