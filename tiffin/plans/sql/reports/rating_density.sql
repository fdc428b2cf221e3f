SELECT * FROM report_densities WHERE measure LIKE '%Rating'
