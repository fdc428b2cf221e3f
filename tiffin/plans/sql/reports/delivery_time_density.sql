SELECT * FROM report_densities WHERE measure = 'delivery_time'
