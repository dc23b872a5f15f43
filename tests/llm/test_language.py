"""Test language identification against exhaustive segmentation, using two synthetic languages."""

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import queries
from strata.llm.language import (
    SMOOTHING,
    fit_language_model,
    identify_languages,
    filter_languages,
)
from strata.llm.lattice import (
    SECTION_BYTES,
    Lattice,
    PieceTrie,
    split_sections,
    word_likelihoods,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    read_rows,
    with_clashing_columns,
)
from tests.support import make_df, collect_rows

PIECES = [bytes([byte]) for byte in range(256)]
PIECES += b"ab,ba,aba,aa,bbb, a, ta,sha,ben,zy,qu".split(b",")
WORDS = [b"a", b" abab", b"aaaa", b"bbbbaba", b"b\xc3\xa9ab"]
OTHER_SYLLABLES = "zy qu vé wix gö"
LABELLED_SCHEMA = "text string, lang string"


def segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def test_forward_backward_matches_exhaustive_segmentation():
    piece_probs = np.random.default_rng(6).dirichlet(np.ones(len(PIECES)), size=2).T
    lattice = Lattice(pa.array(WORDS), PieceTrie(PIECES))
    weights = np.log(piece_probs[lattice.pieces])
    posteriors = lattice.edge_posteriors(weights[:, 0])
    for word_index, word in enumerate(WORDS):
        paths = [(path, piece_probs[path].prod(axis=0)) for path in segmentations(word)]
        total_prob = sum(prob for _, prob in paths)
        assert lattice.log_likelihoods(weights)[word_index] == pytest.approx(
            np.log(total_prob)
        )
        weighted_counts = sum(
            np.bincount(path, minlength=len(PIECES)) * prob[0] for path, prob in paths
        )
        edge_mask = lattice.word_of_edge == word_index
        actual = np.bincount(
            lattice.pieces[edge_mask], posteriors[edge_mask], len(PIECES)
        )
        assert actual == pytest.approx(weighted_counts / total_prob[0])


@pytest.mark.parametrize("size", [1, 2, 7, 1500, 10_000])
def test_likelihoods_are_independent_of_lattice_size(size):
    log_probs = np.log(
        np.random.default_rng(9).dirichlet(np.ones(len(PIECES)), size=2).T
    )
    words = pa.array([*WORDS, b"ab" * 550 + b"j" + b"b" * 90, b"a"])
    trie = PieceTrie(PIECES)
    full_lattice = Lattice(words, trie)
    expected = full_lattice.log_likelihoods(log_probs[full_lattice.pieces])
    assert word_likelihoods(words, trie, log_probs, size) == pytest.approx(
        expected, rel=1e-12
    )


def test_sections_split_inside_candidate_pieces_only_when_forced():
    words = pa.array([b"a" * 5000, b"j" * 2500, b"ab"])
    joined = PieceTrie(PIECES).joined
    sections, word_indices = split_sections(words, joined)
    assert list(map(len, sections.to_pylist())) == [5000, 1024, 1024, 452, 2]
    assert word_indices.tolist() == [0, 1, 1, 1, 2]
    forced_sections = split_sections(words, joined, force=True)[0].to_pylist()
    assert max(map(len, forced_sections)) <= 2 * SECTION_BYTES
    assert b"".join(forced_sections) == b"".join(words.to_pylist())


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(7)
    rows = [(generate_text(rng, 40), "aa") for _ in range(30)]
    rows += [(generate_text(rng, 40, OTHER_SYLLABLES), "zz") for _ in range(10)]
    rows += [(None, "nothing"), (" ", "blank"), ("unlabelled", None), rows[0]]
    return with_clashing_columns(make_df(spark, LABELLED_SCHEMA, *rows))


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, PIECES)


def test_additional_iteration_increases_likelihood(labelled, model):
    assert model.languages == ("aa", "zz")
    assert np.exp(model.log_probabilities).sum(axis=0) == pytest.approx(
        [1, 1], abs=1e-4
    )
    texts = (
        labelled.filter("lang = 'aa'").select("text").toArrow()["text"].combine_chunks()
    )
    baseline = fit_language_model(labelled, PIECES, iterations=1)
    assert (
        model.log_likelihoods(texts)[:, 0].sum()
        > baseline.log_likelihoods(texts)[:, 0].sum()
    )


def test_prediction_uses_full_text_not_just_prefix(model):
    rng = random.Random(8)
    text = f"{generate_text(rng, 5000)} {generate_text(rng, 50_000, OTHER_SYLLABLES).upper()}"
    assert model.identify(pa.array([text])).to_pylist() == [
        {"lang_pred": "zz", "score": 1.0}
    ]


def test_very_long_word_is_not_truncated(model):
    texts = pa.array(["j" * 10, " " + "j" * 20, "j" * 2_000_000 + "\n"])
    short, longer, longest = model.log_likelihoods(texts)
    assert longest == pytest.approx(short + (longer - short) * 199_999)


@pytest.mark.parametrize("length", [1023, 1024, 1025, 1919, 1920, 5000])
@pytest.mark.parametrize("unit", ["shabenab", "aba", "a", "b"])
def test_text_without_whitespace_is_scored_as_one_word(model, unit, length):
    text = (unit * length)[:length]
    full_lattice = Lattice(pa.array([f" {text}"]), model.trie)
    expected = full_lattice.log_likelihoods(
        model.log_probabilities[full_lattice.pieces]
    )
    assert model.log_likelihoods(pa.array([text])) == pytest.approx(expected, rel=1e-9)


def test_fit_counts_pieces_at_every_offset_of_text_without_whitespace(spark):
    text = "shabenab" * 500
    fitted_model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, (text, "aa")), PIECES, iterations=1
    )
    full_lattice = Lattice(pa.array([f" {text}"]), fitted_model.trie)
    posteriors = full_lattice.edge_posteriors(
        np.full(len(full_lattice.pieces), -np.log(len(PIECES)))
    )
    piece_probs = (
        np.bincount(full_lattice.pieces, posteriors, len(PIECES)) / posteriors.sum()
    )
    expected = (1 - SMOOTHING) * piece_probs + SMOOTHING / len(PIECES)
    assert np.exp(fitted_model.log_probabilities[:, 0]) == pytest.approx(
        expected, rel=1e-5
    )


def test_edge_case_rows_are_undetermined_only_without_letters(spark, model):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    actual = identify_languages(docs, model).collect()
    rows_with_letters = [
        row for row in EDGE_CASE_ROWS if any(map(str.isalpha, row[1] or ""))
    ]
    assert sort_rows(row[:2] for row in actual) == sort_rows(EDGE_CASE_ROWS)
    assert sort_rows(row[:2] for row in actual if row.lang_pred != "und") == sort_rows(
        rows_with_letters
    )
    assert all(
        r.score == 0 if r.lang_pred == "und" else 0.5 <= r.score <= 1 for r in actual
    )
    filtered_df = filter_languages(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert sort_rows(row[:2] for row in filtered_df.collect()) == sort_rows(
        rows_with_letters
    )
    assert identify_languages(make_documents(spark, []), model).collect() == []


def test_filters_by_language_and_min_score(spark, model):
    docs = make_documents(spark, [(1, "zyqu vé"), (2, "tasha benol"), (3, "j")])
    filtered_df = filter_languages(docs, model, languages=["zz"], min_score=0.9)
    assert collect_rows(filtered_df, "doc_id") == [(1,)]


def test_tie_predicts_first_language_and_empty_model_predicts_undetermined(spark):
    tied_model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, ("same", "y"), ("same", "x")), PIECES, 1
    )
    assert tied_model.identify(pa.array(["same"])).to_pylist() == [
        {"lang_pred": "x", "score": 0.5}
    ]
    empty_model = fit_language_model(make_df(spark, LABELLED_SCHEMA), PIECES)
    assert empty_model.identify(pa.array(["same"])).to_pylist() == [
        {"lang_pred": "und", "score": 0}
    ]


def test_accuracy_on_held_out_documents(spark, corpus):
    true_languages = dict(read_rows(corpus, "documents", "doc_id", "lang"))
    rows = queries.predicted_languages(spark, corpus).collect()
    assert len(rows) == len(true_languages)
    assert (
        np.mean(
            [
                row.lang_pred == true_languages[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        > 0.98
    )
