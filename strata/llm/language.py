"""Language identification using unigram models over a single public subword vocabulary.

Each language assigns every piece a probability, as in Kudo, "Subword Regularization" (2018). The
likelihood of a text is the sum over all its segmentations, computed with the forward algorithm.
Texts are lowercased and each word is prefixed with a space. No piece spans two words, so the sum
factorizes over words and each distinct word is scored once. Scores are exact for words of any
length, including whole paragraphs of Chinese or Thai.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from strata.functions.sql import array_literal
from strata.llm import ragged
from strata.llm.documents import TEXT
from strata.llm.lattice import Lattice, PieceTrie, split_sections, word_likelihoods
from strata.llm.workers import batch_udf, prepare_workers
from strata.operators.frames import aggregate
from strata.scratch import ScratchDir

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# Fraction of each language's probability mass spread uniformly, so no piece has zero probability.
SMOOTHING = 0.005

# Budget for the bytes of words in one lattice; divided by the number of languages being scored.
LATTICE_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Unigram log probabilities, with one row per piece and one column per language."""

    trie: PieceTrie
    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log likelihood of each full text under each language."""
        words, word_ids, offsets = _distinct_words(texts)
        max_bytes = LATTICE_BYTES // len(self.languages)
        word_scores = word_likelihoods(
            words, self.trie, self.log_probabilities, max_bytes
        )
        text_ids = ragged.owners(np.diff(offsets))
        sums = [
            np.bincount(text_ids, column[word_ids], len(texts))
            for column in word_scores.T
        ]
        return np.stack(sums, axis=1)

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its posterior under a uniform prior."""
        labels = pa.repeat(UNDETERMINED, len(texts))
        scores = pa.repeat(0.0, len(texts))
        if self.languages:
            likelihoods = self.log_likelihoods(texts)
            odds = np.exp(likelihoods - likelihoods.max(axis=1, keepdims=True))
            has_letter = pc.match_substring_regex(texts, r"\pL")
            predictions = pa.array(self.languages).take(likelihoods.argmax(axis=1))
            labels = pc.if_else(has_letter, predictions, labels)
            scores = pc.if_else(has_letter, 1 / odds.sum(axis=1), scores)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    def expected_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield expected piece counts over all segmentations, weighted by word frequency."""
        counts = np.zeros(self.log_probabilities.size)
        for batch in batches:
            words = batch["word"]
            lang_ids = batch["language"].to_numpy()
            frequencies = batch["frequency"].to_numpy()
            for chunk in ragged.iter_batch_slices(
                ragged.flatten_bytes(words)[1], LATTICE_BYTES // 4
            ):
                lattice = Lattice(words[chunk], self.trie)
                word_ids = lattice.word_of_edge + chunk.start
                cells = lattice.pieces * len(self.languages) + lang_ids[word_ids]
                posteriors = lattice.edge_posteriors(self.log_probabilities.take(cells))
                np.add.at(counts, cells, posteriors * frequencies[word_ids])
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "expected": counts[cells]})


def fit_language_model(
    docs: DataFrame, pieces: Sequence[bytes], iterations: int = 2
) -> LanguageModel:
    """Fit a model on the full texts of every non-null ``lang`` using expectation maximization.

    ``pieces`` is a byte-level vocabulary. The texts are scanned once to count words. Each
    iteration is a job over those counts that returns one value per piece and language. Null and
    empty texts contribute nothing, duplicate rows are each counted and other columns are ignored.
    An empty table produces a model with no languages.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    labelled = docs.selectExpr("CAST(lang AS string)", "text").filter(
        "lang IS NOT NULL"
    )
    lang_rows = (
        labelled.select("lang").distinct().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_rows) > MAX_LANGUAGES or iterations < 1:
        raise ValueError(
            f"A model has at most {MAX_LANGUAGES} languages and needs an iteration"
        )
    languages = tuple(row.lang for row in lang_rows)
    trie = PieceTrie(pieces)
    counts = np.ones((trie.n_pieces, len(languages)))
    with ScratchDir(spark) as scratch:
        word_counts = scratch.materialize(_word_frequencies(labelled, languages, trie))
        for _ in range(iterations):
            counts = _expected_counts(
                word_counts, _estimate_model(trie, languages, counts)
            )
    observed = np.flatnonzero(counts.any(axis=0))
    return _estimate_model(
        trie, tuple(languages[i] for i in observed), counts[:, observed]
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its probability ``score``, based only on the full text.

    The result is ``und`` with a score of 0 if the text is null or has no letters, or if the model
    has no languages. Ties go to the language that sorts first. Rows are scored independently, so
    duplicate rows and null ids are preserved.
    """
    pred = _predict_language(docs, model)
    return docs.withColumns({"lang_pred": pred["lang_pred"], "score": pred["score"]})


def filter_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages; ``und`` is always excluded. All columns
    are preserved.
    """
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    pred = _predict_language(docs, model)
    return docs.filter(
        pred["lang_pred"].isin(*sorted(allowed)) & (pred["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    return_type = "struct<lang_pred: string, score: double>"
    return batch_udf(docs.sparkSession, model.identify, return_type)(expr(TEXT))


def _estimate_model(
    trie: PieceTrie, languages: tuple[str, ...], counts: np.ndarray
) -> LanguageModel:
    probabilities = counts / np.maximum(counts.sum(axis=0), np.finfo(float).tiny)
    smoothed = (1 - SMOOTHING) * probabilities + SMOOTHING / trie.n_pieces
    return LanguageModel(
        trie, languages, np.log(smoothed).astype(np.float32, order="C")
    )


def _expected_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    model_bc = word_counts.sparkSession.sparkContext.broadcast(model)
    partial_sums = word_counts.mapInArrow(
        lambda batches: model_bc.value.expected_counts(batches),
        "cell long, expected double",
    )
    sums = aggregate(partial_sums, ["cell"], expected="sum(expected)").toArrow()
    model_bc.unpersist()
    counts = np.zeros(model.log_probabilities.shape)
    counts.put(sums["cell"].to_numpy(), sums["expected"].to_numpy())
    return counts


def _word_frequencies(
    docs: DataFrame, languages: tuple[str, ...], trie: PieceTrie
) -> DataFrame:
    """Count words by language index, pre-aggregating per batch before the shuffle.

    Long words are split into sections of bounded length. A run of over a kilobyte with no safe
    split point, such as a line of dashes, is therefore treated as several words during training.
    """
    lang_index = (
        f"array_position(CAST({array_literal(languages)} AS array<string>), lang) - 1"
    )
    texts = docs.selectExpr(f"{lang_index} AS language", f"{TEXT} AS text")
    count_fn = partial(_count_words, joined=trie.joined)
    partial_counts = texts.mapInArrow(
        count_fn, "language long, word binary, frequency long"
    )
    return aggregate(partial_counts, ["language", "word"], frequency="sum(frequency)")


def _count_words(
    batches: Iterator[pa.RecordBatch], joined: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, occurrences, offsets = _distinct_words(batch["text"])
        lang_ids = np.repeat(batch["language"].to_numpy(), np.diff(offsets))
        pairs = occurrences.astype(np.int64) * MAX_LANGUAGES + lang_ids
        pairs, frequencies = np.unique(pairs, return_counts=True)
        word_ids, lang_ids = np.divmod(pairs, MAX_LANGUAGES)
        sections, pair_idx = split_sections(words.take(word_ids), joined, force=True)
        columns = [
            lang_ids[pair_idx],
            sections.cast(pa.binary()),
            frequencies[pair_idx],
        ]
        yield pa.record_batch(columns, ["language", "word", "frequency"])


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, the dictionary index of each occurrence, and per-text offsets."""
    tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    words = tokens.flatten()
    offsets = ragged.lengths_to_offsets(tokens.value_lengths().to_numpy())
    # Splitting produces empty tokens for leading and trailing whitespace.
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(non_empty).dictionary_encode()
    prefixed = pc.binary_replace_slice(encoded.dictionary, 0, 0, " ")
    return (
        prefixed,
        encoded.indices.to_numpy(),
        ragged.lengths_to_offsets(non_empty)[offsets],
    )
