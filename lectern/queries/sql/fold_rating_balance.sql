-- uses: group_folds, ratings
SELECT
    cell.target_col,
    cell.fold,
    cell.rating,
    count(*) FILTER (member.fold = cell.fold AND member.rating = cell.rating) AS valid_rows,
    count(DISTINCT prof_id) FILTER (member.fold = cell.fold AND member.rating = cell.rating) AS valid_professors,
    count(*) FILTER (member.fold <> cell.fold AND member.rating = cell.rating) AS train_rows,
    valid_rows / greatest(count(*) FILTER (member.fold = cell.fold), 1) AS valid_share,
    train_rows / greatest(count(*) FILTER (member.fold <> cell.fold), 1) AS train_share
FROM (SELECT DISTINCT target_col, fold, rating FROM group_folds, ratings) AS cell
JOIN (FROM model_ready_reviews JOIN group_folds USING (target_col, prof_id)) AS member USING (target_col)
GROUP BY cell.target_col, cell.fold, cell.rating
