SELECT flower_id,
    (ntile(5) OVER (ORDER BY flower_id) - 1)::INTEGER AS plain_fold,
    if(true_label IS NULL, NULL, ntile(5) OVER (PARTITION BY true_label ORDER BY flower_id) - 1)::INTEGER AS stratified_fold
FROM flowers
