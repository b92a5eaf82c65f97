"""The quality filter keeps the columns of its input, whatever their names."""

from apron.llm import quality


def test_documents_may_have_a_score_of_their_own(spark):
    docs = spark.createDataFrame([(1, "a b c", 7), (2, None, 8), (3, "", None)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "doc_id long, quality int")
    kept = quality.drop_low_quality(docs, labels)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} <= {tuple(r) for r in docs.collect()}
