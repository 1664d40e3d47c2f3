"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning (2012), "Baselines and bigrams", with a logistic loss so that scores are
probabilities.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.sql import column
from panelcast.llm.frames import batched_udf, packed, unpack_row, utf8
from panelcast.llm.ngrams import NgramHasher, count_buckets, build_folding_table
from panelcast.workspace import materialize

_MIN_FEATURES = 32
_BUCKETS_PER_CHUNK = 100_000
_PASSAGE_CHARACTERS, _PASSAGE_OVERLAP = 4_096, 64
_SPARSE_VECTOR_TYPE = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with a bias and one weight (log-count ratio * coefficient) per hash bucket."""

    hasher: NgramHasher
    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        *,
        text_column: str = "text",
        label_column: str = "toxic",
        orders: range = range(4, 9),
        min_ratio: float = 2.0,
        penalty: float = 10.0,
    ) -> "ToxicityModel":
        """Train on texts labelled 0 or 1, deduplicated by text using the majority label.

        Each feature is an n-gram presence indicator scaled by its toxic/non-toxic log-count ratio.
        N-grams are dropped if their ratio is not statistically significant or is within a factor
        of ``min_ratio`` of 1, which removes most of those that only reflect the length of toxic
        texts. All others are kept, so model size is bounded only by the 2 ** 22 hash buckets. If
        fewer than 32 n-grams reach significance, the 32 most significant are used instead.

        Coefficients are fitted on passages, the unit that :meth:`score` evaluates: a long text is
        represented by the passage with the highest sum of log-count ratios. ``penalty`` is the
        precision of a Gaussian prior on the coefficients. With fewer than two classes, the model
        predicts the smoothed base rate.
        """
        hasher = NgramHasher(orders, 22, build_folding_table("LMNS"))
        n_cores = examples.sparkSession.sparkContext.defaultParallelism
        texts = materialize(
            examples.select(
                utf8(text_column).alias("text"), column(label_column).alias("label")
            )
            .filter("int(label) IN (0, 1)")
            .groupBy("text")
            .agg(F.expr("int(avg(int(label)) >= 0.5)").alias("label"))
        ).coalesce(n_cores)
        label_counts = dict(texts.groupBy("label").count().collect())
        n_texts = np.array([[label_counts.get(0, 0)], [label_counts.get(1, 0)]])
        weights = np.zeros(hasher.n_buckets, np.float32)
        baseline = cls(
            hasher, weights, float(np.log((n_texts[1, 0] + 1) / (n_texts[0, 0] + 1)))
        )
        if not n_texts.all():
            return baseline

        counts = count_buckets(
            texts,
            lambda text: [_distinct_buckets(hasher, hasher.characters(text))],
            2,
            hasher.n_buckets,
        )
        features = _select_significant_buckets(counts, n_texts, min_ratio)
        if not len(features):
            return baseline
        ratios = _log_count_ratios(counts[:, features], n_texts)

        is_feature = np.zeros(hasher.n_buckets, bool)
        is_feature[features] = True
        vectorize = partial(_scaled_features, hasher, is_feature, features, ratios)
        vectors = texts.select(
            "label", batched_udf(vectorize, VectorUDT())("text").alias("features")
        )
        regression = LogisticRegression(
            regParam=penalty / n_texts.sum(),
            standardization=False,
            tol=1e-5,
            maxIter=200,
        ).fit(materialize(vectors))
        weights[features] = ratios * regression.coefficients.toArray()
        return cls(hasher, weights, regression.intercept)

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace the ``score`` column with the probability that the text is toxic.

        A long text gets its maximum passage score, because over many pages the n-grams of any word
        occur by chance. The score depends only on the text, so identical texts score the same.
        Null or empty text has no features and is scored on the bias alone. Empty input returns no
        rows. No shuffle is required.
        """
        hasher, bias = self.hasher, self.bias
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(
            (self.weights, self.weights != 0)
        )

        def compute_margin(text: bytes) -> float:
            weights, is_feature = broadcast_weights.value
            return bias + max(
                weights[_distinct_buckets(hasher, passage, is_feature)].sum(dtype=float)
                for passage in _split_passages(hasher.characters(text))
            )

        probability = 1 / (
            1 + F.exp(-batched_udf(compute_margin, "double")(utf8(text_column)))
        )
        return unpack_row(packed(docs, score=probability), "score")


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``max_examples`` non-null labels by lowest id hash and join them to their texts.

    The limit keeps the labels small enough to broadcast, which avoids shuffling the corpus.
    """
    sampled_labels = (
        labels.select(
            column(id_column).alias("id"), column(label_column).alias("label")
        )
        .dropna()
        .orderBy(F.xxhash64(F.lit(seed), "id"), "label")
        .limit(max_examples)
    )
    texts = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    return (
        texts.join(F.broadcast(sampled_labels), "id")
        .drop("id")
        .toDF(text_column, label_column)
    )


def _split_passages(characters: np.ndarray) -> list[np.ndarray]:
    starts = range(0, max(len(characters), 1), _PASSAGE_CHARACTERS)
    return [
        characters[start : start + _PASSAGE_CHARACTERS + _PASSAGE_OVERLAP]
        for start in starts
    ]


def _distinct_buckets(
    hasher: NgramHasher, text: np.ndarray, wanted: np.ndarray | None = None
) -> np.ndarray:
    """Return a text's sorted, distinct hash buckets, optionally filtered by the ``wanted`` mask."""
    chunks = [np.empty(0, np.uint32)]
    for _, buckets in hasher.buckets(text):
        chunks.append(
            buckets if wanted is None else buckets.compress(wanted.take(buckets))
        )
    ordered = np.sort(np.concatenate(chunks))
    return np.concatenate(
        [ordered[:1], ordered[1:].compress(ordered[1:] != ordered[:-1])]
    )


def _log_count_ratios(counts: np.ndarray, n_texts: np.ndarray) -> np.ndarray:
    return np.log(
        (counts[1] + 1) / (counts[0] + 1) * ((n_texts[0] + 2) / (n_texts[1] + 2))
    )


def _select_significant_buckets(
    counts: np.ndarray, n_texts: np.ndarray, min_ratio: float
) -> np.ndarray:
    """Select buckets whose G statistic exceeds ``2 log m``, roughly the null maximum of m tests."""
    is_seen = counts.any(axis=0)
    eligible = np.flatnonzero(
        is_seen & (np.abs(_log_count_ratios(counts, n_texts)) >= np.log(min_ratio))
    )
    chunks = np.array_split(eligible, 1 + len(eligible) // _BUCKETS_PER_CHUNK)
    g_stats = np.concatenate(
        [_g_statistics(counts[:, chunk], n_texts) for chunk in chunks]
    )
    n_significant = np.count_nonzero(g_stats > 2 * np.log(max(is_seen.sum(), 1)))
    top_indices = np.argsort(-g_stats, kind="stable")[
        : max(n_significant, _MIN_FEATURES)
    ]
    return np.sort(eligible[top_indices])


def _g_statistics(counts: np.ndarray, n_texts: np.ndarray) -> np.ndarray:
    observed = np.stack([counts, n_texts - counts])
    expected = observed.sum(axis=1, keepdims=True) * n_texts / n_texts.sum()
    ratio = np.divide(
        observed, expected, out=np.ones_like(expected), where=observed > 0
    )
    return 2 * (observed * np.log(ratio)).sum(axis=(0, 1))


def _scaled_features(
    hasher: NgramHasher,
    wanted: np.ndarray,
    features: np.ndarray,
    ratios: np.ndarray,
    text: bytes,
) -> tuple:
    """Return the sparse feature vector of the passage with the highest sum of log-count ratios."""
    passages = _split_passages(hasher.characters(text))
    index_arrays = (
        np.searchsorted(features, _distinct_buckets(hasher, passage, wanted))
        for passage in passages
    )
    top_indices = max(index_arrays, key=lambda indices: ratios[indices].sum())
    return (
        _SPARSE_VECTOR_TYPE,
        len(features),
        top_indices.astype(np.int32),
        ratios[top_indices],
    )
