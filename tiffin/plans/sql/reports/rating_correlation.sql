SELECT * FROM rating_matrix
