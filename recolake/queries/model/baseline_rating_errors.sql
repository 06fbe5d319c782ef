-- uses: chronological_split, baseline_movie_scores
WITH test AS (
    SELECT * FROM chronological_split LEFT JOIN baseline_movie_scores USING (movie_id)
    WHERE split_name = 'test'
), errors AS (
    SELECT predictor, user_id, user_mean + bias_weight * movie_bias - rating AS miss
    FROM (VALUES ('user_mean', 0), ('movie_bias', 1)) AS predictors(predictor, bias_weight)
    LEFT JOIN test ON true
)
SELECT predictor, count(user_id) AS test_rows, count(miss) AS evaluated_rows,
       evaluated_rows / greatest(test_rows, 1) AS prediction_coverage,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM errors
GROUP BY predictor
