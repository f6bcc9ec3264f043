SELECT rating::INT AS rating FROM range(1, 6) AS scale(rating)
