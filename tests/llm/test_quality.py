import pytest

from tidings.llm.quality import fit_quality, score_quality


@pytest.mark.parametrize("per_label", [100, 5000])
def test_scores_keep_the_odds_of_all_labels(spark, per_label):
    """Equal texts say nothing of their label, so their score is the share of label 1."""
    documents = spark.range(3000).selectExpr("id as doc_id", "'the same few words' as text")
    labels = spark.range(3000).selectExpr("id as doc_id", "int(id % 10 > 0) as quality")
    model = fit_quality(documents, labels, per_label=per_label)
    assert score_quality(documents.limit(1), model).first()["score"] == pytest.approx(0.9, abs=0.04)
