SELECT word, (row_number() OVER (ORDER BY count(*) DESC, word))::INT AS word_rank, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(lower(comment_text), '[a-z'']+')) AS word FROM reviews)
WHERE length(word) >= 4 AND word NOT IN (SELECT word FROM stop_words WHERE list_name = 'english')
GROUP BY word
QUALIFY word_rank <= 25
