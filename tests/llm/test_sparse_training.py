from pyspark.sql.functions import expr, xxhash64

from tabspark.llm.sparse_features import character_ngrams
from tabspark.llm.sparse_training import TrainingExamples


def test_heavily_duplicated_row_is_sampled_once(spark):
    docs_df = spark.range(600).selectExpr(
        "id AS doc_id",
        "translate(string(id), '0123456789', 'abcdefghij') AS text",
        "id % 2 AS label",
    )
    first_sampled_df = docs_df.orderBy(xxhash64("doc_id")).limit(1)
    skewed_df = docs_df.union(
        first_sampled_df.withColumn("copy", expr("explode(sequence(1, 50000))")).drop(
            "copy"
        )
    )
    baseline_sample, skewed_sample = (
        TrainingExamples.drawn(df, df, character_ngrams, 20)
        for df in (docs_df, skewed_df)
    )
    assert list(skewed_sample.counts) == [20, 20]
    assert sorted(skewed_sample.rows.collect()) == sorted(
        baseline_sample.rows.collect()
    )
