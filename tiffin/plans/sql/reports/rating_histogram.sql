SELECT * FROM report_histograms WHERE measure LIKE '%Rating'
