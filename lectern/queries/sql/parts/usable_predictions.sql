SELECT * FROM predictions WHERE true_rating BETWEEN 1 AND 5 AND predicted_rating BETWEEN 1 AND 5
