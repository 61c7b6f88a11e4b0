WITH guesses AS $guessed_species, classes AS (
    SELECT class,
        count(*) FILTER (actual = class) AS support,
        count(*) FILTER (actual = predicted) AS n_correct,
        coalesce(n_correct / nullif(count(*) FILTER (predicted = class), 0), 0) AS p,
        coalesce(n_correct / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS class FROM guesses)
    GROUP BY class
)
SELECT class::VARCHAR AS item, p AS precision_score, r AS recall_score, f1, support FROM classes
UNION ALL
SELECT 'accuracy', NULL, NULL, sum(n_correct) / sum(support), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'macro', avg(p), avg(r), avg(f1), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted', wavg(p, support), wavg(r, support), wavg(f1, support), sum(support)::BIGINT FROM classes
