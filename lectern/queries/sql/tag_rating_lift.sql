-- uses: target_ratings, tag_frequency
SELECT
    *,
    (row_number() OVER (
        PARTITION BY target_col ORDER BY round(rating_lift_vs_absent, 9) DESC NULLS LAST, support DESC, tag
    ))::INT AS lift_rank,
    lift_rank <= 5 AS in_top_five,
    lift_rank > count(*) OVER (PARTITION BY target_col) - 5 AS in_bottom_five
FROM (
    SELECT
        target_col,
        tag,
        count(*) FILTER (list_contains(tag_list, tag)) AS support,
        support / count(*) AS share_of_reviews,
        avg(rating) FILTER (list_contains(tag_list, tag)) AS mean_rating_when_present,
        mean_rating_when_present - avg(rating) FILTER (NOT list_contains(tag_list, tag)) AS rating_lift_vs_absent
    FROM target_ratings, tag_frequency
    WHERE tag_uses >= greatest(75, (SELECT count(*) // 50 FROM reviews))
    GROUP BY target_col, tag
)
