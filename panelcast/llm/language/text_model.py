"""Naive Bayes model over character n-grams that scores a text's likelihood in each language."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.sql import column
from panelcast.llm.frames import uniform, utf8
from panelcast.llm.ngrams import NgramHasher, build_folding_table
from panelcast.workspace import materialize

TEXT_SCORES_SCHEMA = "log_likelihoods: array<double>, familiarity: double"
"""Output schema of the scoring function returned by :meth:`TextModel.reader`."""

_UNSEEN_SHARE = 0.01
_BYTES_PER_CELL = 8
_NGRAMS_PER_CHUNK = 1 << 22


@dataclass(frozen=True)
class TextModel:
    """Model weights as a CSR matrix, with an entry per observed (n-gram bucket, language) pair.

    The entries of bucket b run from ``starts[b]`` to ``starts[b + 1]``. ``gains`` holds each
    entry's log-likelihood ratio against an n-gram that was never observed in that language.
    """

    languages: tuple[str, ...]
    hasher: NgramHasher
    starts: np.ndarray
    labels: np.ndarray
    gains: np.ndarray

    @classmethod
    def train(
        cls,
        labelled: DataFrame,
        *,
        text_column: str = "text",
        label_column: str = "lang",
        texts_per_language: int = 5_000,
        max_bytes: int = 128 << 20,
        seed: int = 0,
    ) -> "TextModel":
        """Train on letter 1- to 3-grams from a hash sample of about ``texts_per_language`` per label.

        Rows without a label or text contribute no n-grams, and long texts are not truncated. Every
        label is included, however rare, at a cost of eight bytes per distinct n-gram. If there are
        no labels, the model has no languages.

        The model size is checked before collecting to the driver. Exceeding ``max_bytes`` raises
        ``ValueError`` rather than dropping labels. The default fits 250 fully dense languages.
        """
        examples = labelled.select(
            column(label_column).cast("string").alias("language"),
            utf8(text_column).alias("text"),
        ).filter("language IS NOT NULL")
        label_counts = materialize(examples.groupBy("language").count())
        label_bytes = (
            label_counts.agg(F.sum(F.octet_length("language") + 8)).first()[0] or 0
        )
        _check_model_size(label_bytes, max_bytes)

        hasher = NgramHasher(range(1, 4), 16, build_folding_table("LM"))
        ngram_counts = materialize(
            examples.join(F.broadcast(label_counts), "language")
            .filter(uniform(seed, "text") < texts_per_language / F.col("count"))
            .mapInArrow(
                partial(_count_ngrams, hasher), "language string, bucket int, n bigint"
            )
            .groupBy("language", "bucket")
            .agg(F.sum("n").alias("n"))
        )
        _check_model_size(
            label_bytes + _BYTES_PER_CELL * ngram_counts.count(), max_bytes
        )
        languages = tuple(sorted(row.language for row in label_counts.collect()))
        return cls(
            languages,
            hasher,
            *_build_sparse_matrix(ngram_counts.toArrow(), languages, hasher.n_buckets),
        )

    def reader(
        self, spark: SparkSession
    ) -> Callable[[bytes], tuple[list[float], float]]:
        """Broadcast the model and return a function that scores a full text on the executors.

        The function returns the text's log likelihoods, shifted so the maximum is 0, and its
        familiarity: the fraction of its highest-order n-grams seen in training for the most likely
        language. Familiarity is near 0 for an unknown script, and 0 for a text without letters.
        """
        hasher = self.hasher
        n_languages = len(self.languages)
        broadcast_matrix = spark.sparkContext.broadcast(
            (self.starts, self.labels, self.gains)
        )
        return lambda text: _read(hasher, n_languages, broadcast_matrix.value, text)


def _check_model_size(n_bytes: int, max_bytes: int) -> None:
    if n_bytes > max_bytes:
        raise ValueError(
            f"The language model needs {n_bytes} bytes or more, but max_bytes is {max_bytes}. "
            "Check that the label column holds languages, or allow more."
        )


def _count_ngrams(
    hasher: NgramHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts in chunks, so memory use is independent of the label count."""
    pending, n_pending = {}, 0
    for batch in batches:
        for language, text in zip(batch["language"].to_pylist(), batch["text"]):
            for _, buckets in hasher.buckets(hasher.characters(text.as_py())):
                pending.setdefault(language, []).append(buckets)
                n_pending += len(buckets)
                if n_pending >= _NGRAMS_PER_CHUNK:
                    yield from _flush_counts(pending)
                    pending, n_pending = {}, 0
    yield from _flush_counts(pending)


def _flush_counts(pending: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for language, bucket_arrays in pending.items():
        buckets, counts = np.unique(np.concatenate(bucket_arrays), return_counts=True)
        labels = pa.repeat(language, len(buckets))
        yield pa.record_batch(
            {"language": labels, "bucket": buckets.astype(np.int32), "n": counts}
        )


def _build_sparse_matrix(
    entries: pa.Table, languages: tuple[str, ...], n_buckets: int
) -> tuple[np.ndarray, ...]:
    entries = entries.sort_by([("bucket", "ascending"), ("language", "ascending")])
    labels = pc.index_in(
        entries["language"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = entries["n"].to_numpy()
    frequencies = counts / np.bincount(labels, counts)[labels]
    log_ratios = np.log1p(frequencies * n_buckets * (1 - _UNSEEN_SHARE) / _UNSEEN_SHARE)
    offsets = np.searchsorted(entries["bucket"].to_numpy(), np.arange(n_buckets + 1))
    return offsets, labels, log_ratios.astype(np.float32)


def _read(
    hasher: NgramHasher, n_languages: int, matrix: tuple[np.ndarray, ...], text: bytes
) -> tuple[list[float], float]:
    offsets, labels, log_ratios = matrix
    scores = np.zeros(n_languages)
    known_counts = np.zeros(n_languages)
    n_longest = 0
    for order, ngram_buckets in hasher.buckets(hasher.characters(text)):
        buckets, counts = np.unique(ngram_buckets, return_counts=True)
        ends = offsets.take(buckets + 1)
        sizes = ends - offsets.take(buckets)
        entry_indices = (ends - sizes.cumsum()).repeat(sizes)
        entry_indices += np.arange(len(entry_indices))
        entry_labels = labels.take(entry_indices)
        entry_counts = counts.repeat(sizes)
        scores += np.bincount(
            entry_labels, entry_counts * log_ratios.take(entry_indices), n_languages
        )
        if order == hasher.orders[-1]:
            known_counts += np.bincount(entry_labels, entry_counts, n_languages)
            n_longest += len(ngram_buckets)
    if not n_longest or not n_languages:
        return scores.tolist(), 0.0
    # Each character is counted once per n-gram order, so divide by the number of orders.
    log_likelihoods = (scores - scores.max()) / len(hasher.orders)
    return log_likelihoods.tolist(), float(known_counts[scores.argmax()] / n_longest)
