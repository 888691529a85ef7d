"""Language identification by multinomial naive Bayes over hashed character n-grams.

Each task computes partial n-gram counts for its labelled texts, and Spark aggregates them. The
resulting log-probability matrix is broadcast, so texts are scored without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, struct

from flowtide.llm.arrays import GOLDEN_GAMMA, SPACE, flatten_code_points, slice_batches
from flowtide.llm.broadcasting import make_model_udf
from flowtide.runtime import materialize, scratch_scope

UNDETERMINED = "und"
MOST_MODEL_BYTES = 256 << 20

_MAX_LANGUAGES_PER_TASK = 16
_CELLS_SCORED_AT_ONCE = 1 << 22


@dataclass(frozen=True)
class CharacterNgrams:
    """Hashed n-gram features of length 1 to ``longest`` over lowercase letters and separators."""

    longest: int = 4
    bucket_bits: int = 18

    @property
    def n_buckets(self) -> int:
        """The number of features."""
        return 1 << self.bucket_bits

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield one sparse matrix per n-gram length, as bucket indices and per-text offsets."""
        code_points, offsets = flatten_code_points(texts)
        keep = code_points != SPACE
        keep[1:] |= code_points[:-1] != SPACE
        keep[offsets[:-1]] = True
        keep = np.flatnonzero(keep)
        code_points = code_points[keep].astype(np.uint64)
        offsets = np.searchsorted(keep, offsets)

        hashes = np.zeros(len(code_points), np.uint64)
        is_ngram_start = code_points != SPACE
        chars_remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(code_points)
        )
        for length in range(1, self.longest + 1):
            hashes = (
                (hashes ^ (hashes >> 29)) + np.roll(code_points, 1 - length)
            ) * GOLDEN_GAMMA
            starts = np.flatnonzero(is_ngram_start)
            buckets = (hashes[starts] >> 64 - self.bucket_bits).view(np.int64)
            yield buckets, np.searchsorted(starts, offsets)
            is_ngram_start = chars_remaining > length


@dataclass(frozen=True)
class LanguageModel:
    """The sorted languages, their log priors, and a row of log-probabilities per bucket."""

    grams: CharacterNgrams
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text, with its posterior probability."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            # Each character appears in n-grams of every length; rescale to count its evidence once.
            logits = self._log_likelihoods(texts) / self.grams.longest + self.log_priors
            posteriors = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            has_letters = np.asarray(
                pc.match_substring_regex(texts, r"\pL").fill_null(False)
            )
            labels[has_letters] = np.array(self.languages, object)[
                logits.argmax(axis=1)[has_letters]
            ]
            scores[has_letters] = posteriors[has_letters]
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def _log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Multiply the sparse n-gram counts by the log-probability matrix in bounded chunks."""
        sums = np.zeros((len(texts), len(self.languages)))
        chunk_size = _CELLS_SCORED_AT_ONCE // len(self.languages)
        for buckets, offsets in self.grams.of(texts):
            for start in range(0, len(buckets), chunk_size):
                log_probs = self.log_probabilities.take(
                    buckets[start : start + chunk_size], axis=0
                )
                chunk_offsets = np.clip(offsets - start, 0, len(log_probs))
                rows = np.flatnonzero(np.diff(chunk_offsets))
                sums[rows] += np.add.reduceat(
                    log_probs, chunk_offsets[rows], dtype=np.float64
                )
        return sums


def fit_language_model(
    docs: DataFrame, ngrams: CharacterNgrams = CharacterNgrams(), smoothing: float = 0.1
) -> LanguageModel:
    """Fit the model on the full ``text`` of every row with a non-null ``lang``.

    Texts without letters are ignored, and duplicate rows count once per occurrence.

    Raises:
        ValueError: If there are so many languages that the matrix exceeds `MOST_MODEL_BYTES`.
    """
    labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    partial_counts = labelled.select(
        "lang", make_valid_utf8("text").alias("text")
    ).mapInArrow(
        lambda batches: _count_ngrams(batches, ngrams),
        "lang string, bucket bigint, n bigint",
    )
    with scratch_scope(docs.sparkSession):
        totals = materialize(
            partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")), "grams"
        )
        max_languages = MOST_MODEL_BYTES // (4 * ngrams.n_buckets)
        language_rows = totals.filter(col("bucket") == ngrams.n_buckets).take(
            max_languages + 1
        )
        if len(language_rows) > max_languages:
            raise ValueError(f"over {max_languages} languages: lower bucket_bits")
        count_table = totals.toArrow()

    languages = tuple(sorted(row.lang for row in language_rows))
    counts = np.zeros((ngrams.n_buckets + 1, len(languages)))
    columns = pc.index_in(
        count_table["lang"], pa.array(languages, count_table["lang"].type)
    )
    counts[count_table["bucket"].to_numpy(), columns.to_numpy()] = count_table[
        "n"
    ].to_numpy()
    n_texts, counts = counts[-1], counts[:-1]

    # Ignore n-grams unseen in training; smoothing would favour the language with the least data.
    seen = counts.any(axis=1)
    smoothed = counts[seen] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[seen] = np.log(smoothed / smoothed.sum(axis=0))
    return LanguageModel(
        ngrams, languages, np.log(n_texts / n_texts.sum()), log_probabilities
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score`` (0 to 1), based only on each row's full ``text``.

    Texts that are null or have no letters get `UNDETERMINED` and a score of 0, as do all texts if
    the model has no languages. Ties go to the language whose name sorts first.
    """
    schema = "lang_pred string, score double"
    predict = make_model_udf(
        docs.sparkSession, lambda: model, LanguageModel.predict, schema
    )
    scored = docs.withColumn("score", predict(make_valid_utf8("text")))
    return scored.withColumns(
        {name: col("score")[name] for name in ("lang_pred", "score")}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return the unchanged rows with an identified language scoring at least ``min_score``."""
    predictions = identify_languages(
        docs.select(struct("*").alias("row"), "text"), model
    )
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return predictions.filter(is_confident).select("row.*")


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], ngrams: CharacterNgrams
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language. An extra final bucket holds the document count."""
    counts_by_language: dict[str, np.ndarray] = {}

    def flush_counts(language: str) -> pa.RecordBatch:
        counts = counts_by_language.pop(language)
        buckets = np.flatnonzero(counts)
        columns = [pa.repeat(language, len(buckets)), buckets, counts[buckets]]
        return pa.record_batch(columns, ["lang", "bucket", "n"])

    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = counts_by_language.setdefault(
                language, np.zeros(ngrams.n_buckets + 1, np.int64)
            )
            counts[-1] += len(texts)
            for text_slice in slice_batches([texts]):
                for buckets, _ in ngrams.of(text_slice):
                    np.add.at(counts, buckets, 1)
            if len(counts_by_language) > _MAX_LANGUAGES_PER_TASK:
                yield flush_counts(language)
    yield from map(flush_counts, list(counts_by_language))
