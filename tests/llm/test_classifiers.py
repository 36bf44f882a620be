import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tiffin.llm import quality, queries, toxicity
from tiffin.llm.corpus import is_held_out

# Synthetic placeholder for abusive language.
TOXIC_WORD = "blorgwit"


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def scores(spark, score_fn, model, texts) -> list[float]:
    docs = documents(spark, [(None, text) for text in texts])
    return [row[0] for row in docs.select(score_fn(col("text"), model)).collect()]


def with_edge_case_rows(spark, doc_rows, label_rows):
    docs = documents(
        spark,
        [*doc_rows, doc_rows[0], (None, "no id"), *enumerate(EDGE_CASE_TEXTS, 9000)],
    )
    edge_case_labels = [
        label_rows[0],
        (None, 1),
        (1, None),
        (9000, 0),
        (9001, 0),
        (777_777, 1),
    ]
    return docs, labels(spark, [*label_rows, *edge_case_labels])


def test_learns_toxicity_when_most_toxic_documents_are_unlabelled(spark):
    rows = [
        (i, f"{generate_text(i, 40)} {TOXIC_WORD if i % 5 == 0 else ''}")
        for i in range(600)
    ]
    docs, labels_df = with_edge_case_rows(
        spark, rows, [(i, 1) for i in range(0, 200, 5)]
    )
    model = toxicity.fit_toxicity(docs, labels_df, prior=0.2, max_unlabelled=400)
    toxic = [
        f"{generate_text(1000, 30)}, {TOXIC_WORD.upper()}!!",
        f"{'word ' * 200_000}{TOXIC_WORD}",
    ]
    non_toxic = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 40) for seed in range(1001, 1030)),
    ]
    actual = scores(spark, toxicity.toxicity_score, model, toxic + non_toxic)
    assert all(toxicity.THRESHOLD <= score <= 1 for score in actual[:2])
    assert all(0 <= score < toxicity.THRESHOLD for score in actual[2:])


@pytest.mark.parametrize("unlabelled_margin, is_negative", [(0, False), (-6, True)])
def test_pu_risk_gradients_match_finite_differences(unlabelled_margin, is_negative):
    is_positive, prior = np.arange(10) < 4, 0.3
    margins = np.random.default_rng(1).normal(
        np.where(is_positive, 1, unlabelled_margin)
    )

    def objective(margins):
        non_toxic_loss = 1 / (1 + np.exp(-margins))
        non_toxic_risk = (
            non_toxic_loss[~is_positive].mean()
            - prior * non_toxic_loss[is_positive].mean()
        )
        assert (non_toxic_risk < 0) == is_negative
        toxic_risk = prior * (1 - non_toxic_loss[is_positive]).mean()
        return -non_toxic_risk if is_negative else toxic_risk + non_toxic_risk

    numerical_gradients = [
        (objective(margins + h) - objective(margins - h)) / 2e-6
        for h in np.eye(10) * 1e-6
    ]
    assert toxicity.compute_pu_risk_gradients(
        margins, is_positive, prior
    ) == pytest.approx(numerical_gradients, abs=1e-8)


def test_quality_score_separates_prose_from_noisy_and_repetitive_text(spark):
    generators = [
        lambda seed: generate_text(seed, 80),
        lambda seed: generate_text(seed, 80).replace(" ", "$$$ "),
        lambda seed: f"{generate_text(seed, 2)} " * 40,
    ]
    rows = [(i, generators[i % 3](i)) for i in range(150)]
    docs, labels_df = with_edge_case_rows(
        spark, rows, [(i, int(i % 3 == 0)) for i in range(150)]
    )
    model = quality.fit_quality(docs, labels_df, max_examples=100)
    assert len(model.examples) == 100
    unseen = [generate(1000) for generate in generators]
    actual = scores(
        spark,
        quality.quality_score,
        model,
        [*unseen * 2, *EDGE_CASE_TEXTS, generate_text(1, 90_000)],
    )
    assert actual[:9] == [1, 0, 0, 1, 0, 0, 0, 0, 0]
    assert all(0 <= score <= 1 for score in actual)


def test_knn_votes_match_brute_force_including_ties():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(340, 4))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    examples = np.tile(vectors[:40], (2, 1))
    votes = rng.integers(0, 2, 80).astype(float)
    expected = []
    for vector in vectors:
        similarities = np.array([sum(vector * example) for example in examples])
        is_neighbour = similarities >= sorted(similarities)[-5]
        expected.append(
            np.average(votes[is_neighbour], weights=similarities[is_neighbour])
        )
    model = quality.QualityModel(np.eye(4), examples, votes, neighbours=5)
    assert model.vote(vectors) == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize(
    "fit, score, neutral",
    [
        (quality.fit_quality, quality.quality_score, 0.5),
        (toxicity.fit_toxicity, toxicity.toxicity_score, 0),
    ],
)
def test_handles_empty_or_degenerate_training_data(spark, fit, score, neutral):
    for rows in ([], [(1, "some text")]):
        model = fit(documents(spark, rows), labels(spark, []))
        assert scores(spark, score, model, ["some text"]) == [neutral]
    assert scores(spark, score, model, []) == []
    single_example_model = fit(documents(spark, [(1, None)]), labels(spark, [(1, 1)]))
    assert 0 <= scores(spark, score, single_example_model, ["some text"])[0] <= 1


@pytest.mark.parametrize(
    "query, label, least_recall",
    [(queries.quality_votes, "quality", 0.97), (queries.toxicity_scores, "toxic", 0.7)],
)
def test_held_out_accuracy_without_label_leakage(
    spark, sample_dir, tmp_path, query, label, least_recall
):
    ground_truth_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    flipped_label = when(is_held_out(), 1 - col(label)).otherwise(col(label))
    ground_truth_df.withColumn(label, flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").drop("lang", "source")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    predictions_df = query(spark, sample_dir)
    assert sorted(predictions_df.collect()) == sorted(
        query(spark, str(tmp_path)).collect()
    )

    held_out_df = predictions_df.filter("held_out").join(ground_truth_df, "doc_id")
    positive_rate_by_label = dict(
        held_out_df.groupBy(label).agg(avg("predicted")).collect()
    )
    assert (
        positive_rate_by_label[1] >= least_recall and positive_rate_by_label[0] <= 0.03
    )
