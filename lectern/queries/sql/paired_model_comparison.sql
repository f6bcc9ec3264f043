-- uses: usable_predictions
WITH counted AS (
    SELECT DISTINCT ON (run_id, target_col, model, k, review_id) *, abs(true_rating - predicted_rating) AS miss
    FROM usable_predictions
    ORDER BY scored_at DESC, predicted_rating DESC, true_rating DESC, prof_id DESC NULLS LAST
), shared AS (
    SELECT
        {run_id: a.run_id, target_col: a.target_col, model_a: a.model, k_a: a.k, model_b: b.model, k_b: b.k} AS pair,
        a.prof_id,
        (a.miss = 0)::INT - (b.miss = 0)::INT AS hits,
        a.miss - b.miss AS misses
    FROM counted AS a
    JOIN counted AS b USING (run_id, target_col, review_id, true_rating)
    WHERE a.prof_id IS NOT DISTINCT FROM b.prof_id AND (a.model, a.k) < (b.model, b.k)
), means AS (
    SELECT pair, count(*) AS n, avg(hits) AS mean_hits, avg(misses) AS mean_misses FROM shared GROUP BY pair
), clusters AS (
    SELECT pair, n, mean_hits, mean_misses, sum(hits - mean_hits) AS hits, sum(misses - mean_misses) AS misses
    FROM shared JOIN means USING (pair)
    GROUP BY pair, n, mean_hits, mean_misses, prof_id
)
SELECT
    unnest(pair),
    n AS shared_reviews,
    count(*) AS professors,
    mean_hits AS accuracy_diff,
    sqrt(sum(hits * hits) * count(*) / nullif(count(*) - 1, 0)) / n AS accuracy_se,
    mean_misses AS mae_diff,
    sqrt(sum(misses * misses) * count(*) / nullif(count(*) - 1, 0)) / n AS mae_se
FROM clusters
GROUP BY pair, n, mean_hits, mean_misses
