-- uses: encoded_reviews
SELECT review_id, prof_id, comment_no_numbers, comment_clean, tags, labeled, tag_columns FROM encoded_reviews
