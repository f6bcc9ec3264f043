-- uses: derived_reviews
SELECT review_id, prof_id, posted_at, word_count, tag_list, tag_count FROM derived_reviews
