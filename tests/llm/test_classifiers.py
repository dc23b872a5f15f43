"""Tests for the toxicity and quality classifiers. All toxic and low-quality text is synthetic."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import convnet, quality, queries, ragged, toxicity
from strata.llm.convnet import (
    Architecture,
    ByteConvNet,
    ConvNet,
    Sequences,
    TrainingConfig,
)
from strata.llm.examples import SampleLimits, sample_examples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    read_rows,
    with_clashing_columns,
)
from tests.support import make_df, collect_rows, override_spark_conf

SHORT_TRAINING = TrainingConfig(steps=80)
LABELS_SCHEMA = "doc_id long, label int"


def make_small_network(
    combine: str, stride: int, kind: type = ConvNet
) -> tuple[ConvNet, Sequences]:
    rng = np.random.default_rng(1)
    network = kind(
        Architecture(40, 3, (1, 3), 2, stride, combine), rng.normal(size=(40, 3))
    )
    network.weights[:], network.biases[:] = rng.normal(size=(2, 4))
    offsets = ragged.lengths_to_offsets(np.array([9, 0, 2, 23]))
    symbols_per_position = 1 if kind is ByteConvNet else 2
    return network, Sequences(
        rng.integers(0, 40, (offsets[-1], symbols_per_position)), offsets
    )


@pytest.mark.parametrize("combine", ["max", "mean"])
@pytest.mark.parametrize("kind", [ConvNet, ByteConvNet])
def test_predict_matches_reference_implementation(combine, kind):
    network, sequences = make_small_network(combine, stride=4, kind=kind)
    expected = []
    for start, end in zip(sequences.offsets, sequences.offsets[1:]):
        vectors = [
            *network.embeddings[sequences.symbols[start:end]].sum(axis=1),
            *np.zeros((6, 3)),
        ]
        chunk_starts = range(0, max(end - start, 1), 4)
        conv_outputs = [
            [
                (network.filters * vectors[i : i + 3]).sum(axis=(1, 2))
                for i in range(c, c + 4)
            ]
            for c in chunk_starts
        ]
        pooled = np.maximum(np.max(conv_outputs, axis=1) + network.biases, 0)
        chunk_sizes = [min(max(end - start - c, 1), 4) for c in chunk_starts]
        features = (
            pooled.max(axis=0)
            if combine == "max"
            else np.average(pooled, 0, chunk_sizes)
        )
        expected.append(1 / (1 + np.exp(-features @ network.weights)))
    assert network.predict(sequences) == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("combine", ["max", "mean"])
@pytest.mark.parametrize("kind", [ConvNet, ByteConvNet])
def test_gradients_match_finite_differences(combine, kind):
    network, sequences = make_small_network(combine, stride=4, kind=kind)
    labels = np.array([1, 0, 1, 0])
    rng = np.random.default_rng(2)

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.predict(sequences))).mean()

    gradients = network.gradients(sequences, np.arange(4), labels)
    for param, (rows, gradient) in zip(network.parameters, gradients):
        step = 1e-3 * rng.normal(size=gradient.shape) * (gradient != 0)
        param[rows] += step
        loss_plus = compute_loss()
        param[rows] -= 2 * step
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * step).sum(), rel=0.02, abs=1e-6
        )
        param[rows] += step


@pytest.mark.parametrize("at_once", [1, 300, 1 << 20])
def test_byte_lookup_matches_convolution_for_any_batch_size(monkeypatch, at_once):
    rng = np.random.default_rng(7)
    embeddings = rng.normal(size=(256, 8))
    offsets = ragged.lengths_to_offsets(np.array([1, 0, 128, 2431]))
    sequences = Sequences(
        rng.permutation(offsets[-1]).astype(np.uint8)[:, None], offsets
    )
    conv_net, byte_net = (
        cls(quality.ARCHITECTURE, embeddings) for cls in (ConvNet, ByteConvNet)
    )
    conv_net.weights[:] = byte_net.weights[:] = rng.normal(
        scale=0.05, size=len(conv_net.weights)
    )
    expected = conv_net.predict(sequences)
    monkeypatch.setattr(convnet, "POSITIONS_AT_ONCE", at_once)
    assert byte_net.predict(sequences) == pytest.approx(expected, abs=1e-6)


def test_very_long_example_does_not_prolong_training(monkeypatch):
    network, _ = make_small_network("mean", stride=4)
    offsets = ragged.lengths_to_offsets(np.array([10, 20_000]))
    sequences = Sequences(np.arange(offsets[-1])[:, None] % 40, offsets)
    real_gradients, calls = network.gradients, []
    monkeypatch.setattr(
        network, "gradients", lambda *args: calls.append(1) or real_gradients(*args)
    )
    network.fit(
        sequences,
        np.array([0, 1]),
        TrainingConfig(steps=300, per_label=2, long_from=50),
    )
    assert len(calls) == 3 and np.isfinite(network.predict(sequences)).all()


def test_sample_is_bounded_untruncated_and_independent_of_partitioning(spark):
    rows = [(n, f"text {n:03} " * 10) for n in range(60)] + [
        (60, "y" * 5000),
        (None, "no id"),
    ]
    label_rows = [(n, n % 2) for n in range(61)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
        (99, 1),
    ]
    docs = make_documents(spark, rows)
    labels = make_df(spark, LABELS_SCHEMA, *label_rows)
    texts, sampled_labels = sample_examples(
        docs, labels, SampleLimits(rows=8, text_bytes=500)
    )
    repartitioned_texts, _ = sample_examples(
        docs.repartition(5), labels, SampleLimits(rows=8, text_bytes=500)
    )
    assert texts.equals(repartitioned_texts) and np.bincount(
        sampled_labels
    ).tolist() == [5, 5]
    assert all(dict(rows)[int(text[5:8])] == text for text in texts.to_pylist())
    all_texts, _ = sample_examples(
        docs, labels, SampleLimits(rows=100, text_bytes=10**6)
    )
    assert sorted(all_texts.to_pylist()) == [text for _, text in rows[1:61]]


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(3)
    insults = ["", "grumblefool", "", "snarkwit"] * 100
    rows = [
        (n, f"{generate_text(rng, 30)} {word} {generate_text(rng, 30)}")
        for n, word in enumerate(insults)
    ]
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        *((n, n % 2) for n, _ in rows),
        (901, 0),
        (902, 0),
        (909, 0),
    )
    docs = with_clashing_columns(make_documents(spark, rows + EDGE_CASE_ROWS))
    return toxicity.fit_toxicity(docs, labels, training=SHORT_TRAINING)


@pytest.fixture(scope="module")
def quality_model(spark):
    rng = random.Random(4)
    rows = [
        (n, generate_text(rng, 80).replace(" ", " " if n % 2 else "$$ "))
        for n in range(200)
    ]
    labels = make_df(
        spark, LABELS_SCHEMA, *((n, n % 2) for n, _ in rows), (901, 0), (902, 0)
    )
    docs = with_clashing_columns(make_documents(spark, rows + EDGE_CASE_ROWS))
    return quality.fit_quality(docs, labels, training=SHORT_TRAINING)


def test_detects_single_insult_anywhere_in_long_text(toxicity_model):
    clean = generate_text(random.Random(5), 100_000)
    texts = [clean, f"{clean} Snarkwit!", f"{clean} «GRUMBLEFOOL» {clean}", ""]
    assert (toxicity_model.scores(pa.array(texts)).to_numpy() >= 0.5).tolist() == [
        0,
        1,
        1,
        0,
    ]


def test_low_quality_text_scores_low_despite_clean_prefix(quality_model):
    clean = generate_text(random.Random(6), 2000)
    scores = quality_model.scores(
        pa.array([clean, clean + clean.replace(" ", "$$ ") * 9])
    ).to_pylist()
    assert scores[0] > 0.9 and scores[1] < 0.1


@pytest.mark.parametrize(
    "score, name",
    [
        (toxicity.score_toxicity, "toxicity_model"),
        (quality.score_quality, "quality_model"),
    ],
)
def test_edge_case_scores_depend_only_on_text(spark, request, score, name):
    model = request.getfixturevalue(name)
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    scored_df = score(docs, model)
    assert scored_df.columns == docs.columns
    actual = scored_df.select("doc_id", "text", "score").collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(EDGE_CASE_ROWS)
    expected = [model.scores(pa.array([row.text or ""]))[0].as_py() for row in actual]
    assert [row.score for row in actual] == pytest.approx(expected, abs=1e-5)
    assert (
        all(0 <= value <= 1 for value in expected)
        and score(docs.limit(0), model).collect() == []
    )


def test_scores_default_to_half_without_training_examples(spark):
    empty_docs = make_documents(spark, [])
    labels = make_df(spark, LABELS_SCHEMA, (1, 1))
    for fit in (toxicity.fit_toxicity, quality.fit_quality):
        assert fit(empty_docs, labels).scores(pa.array(["", "text"])).to_pylist() == [
            0.5,
            0.5,
        ]


def test_fits_single_class_on_empty_texts(spark):
    docs = make_documents(spark, [(1, None), (2, "")])
    labels = make_df(spark, LABELS_SCHEMA, (1, 0), (2, 0))
    for fit in (toxicity.fit_toxicity, quality.fit_quality):
        model = fit(docs, labels, training=replace(SHORT_TRAINING, steps=5))
        assert model.scores(pa.array([""]))[0].as_py() < 0.5


def test_calibrated_thresholds_separate_labels_per_language(spark):
    scores_by_lang = {
        "low": (0.1, 0.3),
        "high": (0.7, 0.9),
        "plain": (0.2, 0.8),
        None: (0.1, 0.2),
    }
    rows = [
        (lang, scores[n % 2], n % 2)
        for lang, scores in scores_by_lang.items()
        for n in range(20)
    ]
    rows += [("rare", 0.1, 0), ("rare", 0.2, 1), ("low", None, 1)]
    rows_with_ids = ((n, *row) for n, row in enumerate(rows))
    scored_df = make_df(
        spark, "doc_id long, lang string, score double, label int", *rows_with_ids
    )
    thresholds = toxicity.calibrate_thresholds(
        scored_df, scored_df.select("doc_id", "label")
    )
    assert collect_rows(thresholds) == [("high", 0.701), ("low", 0.3), ("plain", 0.5)]
    flagged_df = toxicity.flag_toxic(
        scored_df.selectExpr("*", "'mine' AS threshold"), thresholds
    )
    assert flagged_df.columns == [*scored_df.columns, "threshold", "flagged"]
    toxic_df = flagged_df.filter("flagged").select("lang", "label").distinct()
    assert collect_rows(toxic_df) == [("high", 1), ("low", 1), ("plain", 1)]
    assert toxicity.calibrate_thresholds(scored_df.limit(0), scored_df).collect() == []


def test_flag_toxic_spreads_skewed_language_across_partitions_without_broadcast(spark):
    lang_expr = "array('large', 'other', NULL)[id % 3] AS lang"
    scored_df = spark.range(6000).selectExpr("id AS doc_id", lang_expr, "0.3D AS score")
    thresholds = make_df(spark, "lang string, threshold double", ("large", 0.2))
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with override_spark_conf(spark, shuffle_join_conf):
        flagged_df = toxicity.flag_toxic(scored_df, thresholds)
        rows = flagged_df.selectExpr(
            "flagged", "spark_partition_id() AS task"
        ).collect()
    flagged_per_task = np.bincount([row.task for row in rows if row.flagged])
    assert (
        len(rows) == 6000
        and flagged_per_task.sum() == 2000
        and flagged_per_task.max() < 500
    )
    assert toxicity.flag_toxic(scored_df.limit(0), thresholds).collect() == []
    assert (
        toxicity.flag_toxic(
            scored_df.filter("lang IS NULL"), thresholds.limit(0)
        ).count()
        == 2000
    )


@pytest.mark.parametrize(
    "query, column",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_per_class_recall_on_held_out_documents(spark, data_dir, query, column):
    corpus_dir = str(data_dir / "sf0.1")
    true_labels = dict(read_rows(corpus_dir, "labels", "doc_id", column))
    rows = query(spark, corpus_dir).collect()
    assert len(rows) == len(read_rows(corpus_dir, "documents", "doc_id"))
    for label in (0, 1):
        predictions = [
            r.predicted
            for r in rows
            if r.held_out and true_labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) / len(predictions) > 0.88
