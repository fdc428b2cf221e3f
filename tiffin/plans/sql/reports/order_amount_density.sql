SELECT * FROM report_densities WHERE measure = 'totalAmount'
