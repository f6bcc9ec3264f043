-- uses: judged_reviews
SELECT * FROM judged_reviews WHERE line_id IS NULL AND noise IS NULL
