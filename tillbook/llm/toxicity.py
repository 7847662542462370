"""Toxicity scoring with a weighted k-nearest-neighbours (k-NN) vote over labelled examples.

The vector space has one dimension per word in the examples. Abuse is often a few words in a long text, which
plain cosine similarity would dilute. Each word's TF-IDF, with document frequencies from the whole corpus, is
therefore multiplied by its strength: the posterior probability that it indicates toxicity, smoothed so that it
is never zero. Neighbour search is exact (``block_max``) and votes are weighted by inverse distance. Platt
scaling, fitted on leave-one-out votes, converts votes to probabilities (Platt, 1999).

The model is broadcast, so scoring needs no shuffle. Its size grows with the total size of the example texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.errors import InvalidParameter
from tillbook.llm.arrays import chunks, slice_by_size
from tillbook.llm.block_max import BlockMaxIndex, Vector
from tillbook.llm.columns import (
    restore_input_columns,
    pack_input_columns,
    text_or_empty,
)
from tillbook.llm.words import ALPHANUMERIC, TokenizedTexts
from tillbook.runtime import materialize_steps, scratch_scope

# Prior odds that a word is a toxicity marker, and the clean rate of texts with a marker relative to the base rate.
_MARKER_PRIOR_ODDS = 0.01
_MARKER_CLEAN_RATE = 0.05
# Smoothing term added to every word's strength, divided by 1 + the number of examples containing the word.
_BASE_STRENGTH = 0.5
# Weight of a prior vote for "clean", which dominates when all neighbours are distant.
_VOTE_SMOOTHING = 1.0
_MIN_DISTANCE = 0.01
_ENTRIES_PER_BATCH = 1_000
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_SCORE_TYPE = "struct<score: double, evidence: array<struct<doc_id: bigint, cosine: double, toxic_share: double>>>"


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "),
        ALPHANUMERIC,
    )


def _count_terms(
    texts: pa.Array, vocabulary: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's sorted term ids and counts. Out-of-vocabulary words cannot match and are skipped."""
    tokens = _tokenize(texts)
    vocab_size = len(vocabulary)
    unique_hashes, inverse = np.unique(tokens.hashes, return_inverse=True)
    positions = np.searchsorted(vocabulary, unique_hashes)
    in_vocab = positions < vocab_size
    in_vocab[in_vocab] = vocabulary[positions[in_vocab]] == unique_hashes[in_vocab]
    keys = (
        np.repeat(np.arange(len(texts)), tokens.counts) * (vocab_size + 1)
        + positions[inverse]
    )
    keys, counts = np.unique(keys[in_vocab[inverse]], return_counts=True)
    text_indices, terms = np.divmod(keys, vocab_size + 1)
    for start, end in pairwise(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)).tolist()
    ):
        yield terms[start:end], counts[start:end]


def _compute_term_strengths(
    example_counts: np.ndarray, toxic_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute each term's strength from its total and toxic example counts, given the toxic ``base_rate``."""
    marker_toxic_rate = 1 - _MARKER_CLEAN_RATE * (1 - base_rate)
    log_likelihood_ratio = toxic_counts * np.log(marker_toxic_rate / base_rate) + (
        example_counts - toxic_counts
    ) * np.log(_MARKER_CLEAN_RATE)
    return _logistic(
        np.log(_MARKER_PRIOR_ODDS) + log_likelihood_ratio
    ) + _BASE_STRENGTH / (1 + example_counts)


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted vocabulary and examples. Identical bags of words share one entry, with label counts and minimum id.

    ``entries`` is a compressed Arrow stream of each entry's terms and their counts.
    """

    vocabulary: np.ndarray
    word_examples: np.ndarray
    word_toxic: np.ndarray
    idf: np.ndarray
    entries: bytes
    doc_ids: np.ndarray
    examples: np.ndarray
    toxic: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0


class _NeighbourIndex:
    """A k-NN index over a model's entries. It is several times the model's size, so it is built on the workers."""

    def __init__(self, model: ToxicityModel):
        self.model = replace(model, entries=b"")
        self.usual = (model.toxic.sum() + 1) / (model.examples.sum() + 2)
        self.word_weights = model.idf * _compute_term_strengths(
            model.word_examples, model.word_toxic, self.usual
        )
        vectors = (
            self._weighted(terms.values.to_numpy(), counts.values.to_numpy())
            for batch in pa.ipc.open_stream(model.entries)
            for terms, counts in zip(batch["terms"], batch["counts"], strict=True)
        )
        self.index = BlockMaxIndex.build(vectors, len(model.vocabulary) + 1)

    def vectors(self, texts: pa.Array) -> Iterator[Vector]:
        """Convert each text to a weighted, L2-normalised term vector."""
        return (
            self._weighted(*term_counts)
            for term_counts in _count_terms(texts, self.model.vocabulary)
        )

    def judge(
        self, vector: Vector, evidence: int
    ) -> tuple[float, list[tuple[int, float, float]]]:
        """Return a text's toxicity probability, and the id, cosine and toxic share of its nearest entries."""
        model = self.model
        entries, cosines = self.index.nearest(vector, model.neighbours)
        toxic_counts = model.toxic[entries]
        example_counts = model.examples[entries]
        nearest = zip(
            model.doc_ids[entries],
            np.minimum(cosines, 1),
            toxic_counts / example_counts,
            strict=True,
        )
        score = _logistic(
            model.slope * _compute_weighted_vote(cosines, toxic_counts, example_counts)
            + model.intercept
        )
        return float(score), list(nearest)[:evidence]

    def votes_without(self, entry: int) -> list[tuple[float, int, int]]:
        """Return (leave-one-out vote, label, example count) for each label present in an entry."""
        toxic_count = int(self.model.toxic[entry])
        label_counts = (int(self.model.examples[entry]) - toxic_count, toxic_count)
        return [
            (self._vote_without(entry, label), label, count)
            for label, count in enumerate(label_counts)
            if count
        ]

    def _vote_without(self, entry: int, label: int) -> float:
        model, (terms, weights) = self.model, self.index.vector(entry)
        in_vocab = terms < len(model.vocabulary)
        terms = terms[in_vocab]
        weights = weights[in_vocab]
        doc_freqs = model.word_examples[terms] - 1
        strengths = _compute_term_strengths(
            doc_freqs, model.word_toxic[terms] - label, self.usual
        )
        weights = weights / self.word_weights[terms] * model.idf[terms] * strengths
        entries, cosines = self.index.nearest(
            self._unit(terms[doc_freqs > 0], weights[doc_freqs > 0]),
            model.neighbours + 1,
        )
        is_self = entries == entry
        example_counts = model.examples[entries] - is_self
        toxic_counts = model.toxic[entries] - label * is_self
        top_k = np.flatnonzero(example_counts)[: model.neighbours]
        return _compute_weighted_vote(
            cosines[top_k], toxic_counts[top_k], example_counts[top_k]
        )

    def _weighted(self, terms: np.ndarray, counts: np.ndarray) -> Vector:
        return self._unit(terms, (1 + np.log(counts)) * self.word_weights[terms])

    def _unit(self, terms: np.ndarray, weights: np.ndarray) -> Vector:
        """L2-normalise a vector. Texts with no terms share a sentinel dimension after the vocabulary."""
        if not len(terms):
            return np.array([len(self.word_weights)]), np.ones(1)
        return terms, weights / np.sqrt(weights @ weights)


def _compute_weighted_vote(
    cosines: np.ndarray, toxic_counts: np.ndarray, example_counts: np.ndarray
) -> float:
    """Return the weighted share of toxic neighbours. Duplicate examples add weight only logarithmically."""
    weights = (
        (1 + np.log(example_counts)) * cosines / (1 - cosines + _MIN_DISTANCE) ** 2
    )
    return float(
        weights @ (toxic_counts / example_counts) / (weights.sum() + _VOTE_SMOOTHING)
    )


def _logistic(values: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _valid_text() -> Column:
    return F.make_valid_utf8(text_or_empty()).alias("text")


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = (
        labels.filter(F.col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sampled_labels = F.broadcast(
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    labelled_docs = docs.select(F.col("doc_id").cast("bigint"), _valid_text()).join(
        sampled_labels, "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))


def _count_word_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        tokens = _tokenize(chunk["text"])
        unique_hashes, word_indices = np.unique(tokens.hashes, return_inverse=True)
        keys, _ = np.unique(
            word_indices * len(chunk) + np.repeat(np.arange(len(chunk)), tokens.counts),
            return_counts=True,
        )
        word_indices, text_indices = np.divmod(keys, len(chunk))
        toxic_counts = np.bincount(
            word_indices, chunk["toxic"].to_numpy()[text_indices]
        ).astype(np.int64)
        yield pa.record_batch(
            {
                "word": unique_hashes.view(np.int64),
                "texts": np.bincount(word_indices),
                "toxic": toxic_counts,
            }
        )


def _collect_vocabulary_counts(examples: DataFrame) -> tuple[np.ndarray, ...]:
    """Collect the examples' sorted word hashes, with the total and toxic example counts for each word."""
    word_counts = (
        examples.mapInArrow(
            _count_word_labels, "word bigint, texts bigint, toxic bigint"
        )
        .groupBy("word")
        .agg(*(F.sum(name).cast("int").alias(name) for name in ("texts", "toxic")))
        .toArrow()
    )
    hashes = word_counts["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return (
        hashes[order],
        word_counts["texts"].to_numpy()[order],
        word_counts["toxic"].to_numpy()[order],
    )


def _compute_idf(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(len(vocabulary), np.int64)
        for chunk in chunks(batches):
            for terms, _ in _count_terms(chunk["text"], vocabulary):
                doc_counts[terms] += 1
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    doc_freqs = np.zeros(len(vocabulary))
    partial_counts = docs.select(_valid_text()).mapInArrow(
        count_doc_freqs, "term bigint, texts bigint"
    )
    terms, doc_counts = partial_counts.groupBy("term").sum("texts").toArrow().columns
    doc_freqs[terms.to_numpy()] = doc_counts.to_numpy()
    return (1 + np.log((1 + docs.count()) / (1 + doc_freqs))).astype(np.float32)


def _entries(
    examples: DataFrame, vocabulary: np.ndarray
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    def count_example_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            columns = zip(*_count_terms(chunk["text"], vocabulary), strict=True)
            terms, counts = (
                pa.array(column).cast(pa.list_(pa.int32())) for column in columns
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "toxic": chunk["toxic"],
                    "terms": terms,
                    "counts": counts,
                }
            )

    entries_df = (
        examples.mapInArrow(
            count_example_terms,
            "doc_id bigint, toxic int, terms array<int>, counts array<int>",
        )
        .groupBy("terms", "counts")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("examples"),
            F.sum("toxic").alias("toxic"),
        )
    )
    table = entries_df.orderBy("doc_id").toArrow()
    term_counts = table.select(["terms", "counts"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, term_counts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(term_counts, _ENTRIES_PER_BATCH)
    return sink.getvalue().to_pybytes(), *(
        np.array(table[name]) for name in ("doc_id", "examples", "toxic")
    )


def _broadcast_model(spark: SparkSession, model: ToxicityModel) -> Broadcast:
    """Broadcast the model for ``_get_neighbour_index``. Its code is pickled too, so executors need not install it."""
    return spark.sparkContext.broadcast(
        {"model": zstandard.compress(cloudpickle.dumps(model))}
    )


def _get_neighbour_index(model_broadcast: Broadcast) -> _NeighbourIndex:
    """Return the index of a broadcast model, built once per worker and cached for the broadcast's lifetime."""
    cache = model_broadcast.value
    if "voters" not in cache:
        cache["voters"] = _NeighbourIndex(
            cloudpickle.loads(zstandard.decompress(cache.pop("model")))
        )
    return cache["voters"]


def _map_distinct_vectors(vectors: Iterator[Vector], func) -> list:
    """Apply ``func`` to each vector, reusing the cached result for duplicates."""
    cache, results = {}, []
    for vector in vectors:
        cache_key = vector[0].tobytes() + vector[1].tobytes()
        if cache_key not in cache:
            cache[cache_key] = func(vector)
        results.append(cache[cache_key])
    return results


def _calibrate(spark: SparkSession, model: ToxicityModel) -> ToxicityModel:
    model_broadcast = _broadcast_model(spark, model)

    @F.arrow_udf("array<struct<vote: double, toxic: bigint, examples: bigint>>")
    def compute_leave_one_out_votes(entries: pa.Array) -> pa.Array:
        vote_type = pa.struct(
            {"vote": pa.float64(), "toxic": pa.int64(), "examples": pa.int64()}
        )
        return pa.array(
            map(
                _get_neighbour_index(model_broadcast).votes_without, entries.to_pylist()
            ),
            pa.list_(vote_type),
        )

    votes_df = spark.range(len(model.doc_ids)).select(
        F.inline(compute_leave_one_out_votes("id"))
    )
    histogram = votes_df.groupBy(F.round("vote", 3), "toxic").sum("examples").collect()
    model_broadcast.destroy()
    votes, labels, counts = np.array(sorted(histogram), float).reshape(-1, 3).T
    toxic_count = counts @ labels
    clean_count = counts @ (1 - labels)
    targets = np.where(
        labels == 1, (toxic_count + 1) / (toxic_count + 2), 1 / (clean_count + 2)
    )
    features = np.stack([votes, np.ones_like(votes)], axis=1)
    coefficients = np.zeros(2)
    ridge = 0.01
    for _ in range(50):
        fitted = _logistic(features @ coefficients)
        hessian = (
            features.T * counts * fitted * (1 - fitted)
        ) @ features + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (counts * (targets - fitted)) - ridge * coefficients
        )
        coefficients += step / max(np.abs(step).max(), 1)
    slope, intercept = (
        coefficients
        if coefficients[0] > 0
        else (0.0, np.log((toxic_count + 1) / (clean_count + 1)))
    )
    return replace(model, slope=float(slope), intercept=float(intercept))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 100_000,
) -> ToxicityModel:
    """Fit and calibrate a k-NN model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_examples`` labels are sampled by hash, and the vocabulary includes every word in their texts.
    Labels with a null id or value are ignored. Conflicting labels resolve to toxic, and texts that share an id
    resolve to the lexicographically greatest. With no labels every score is 0.5; if the votes are uninformative,
    the score is roughly the share of toxic examples.
    """
    if min(neighbours, max_examples) < 1:
        raise InvalidParameter("neighbours and max_examples must be at least 1")
    spark = docs.sparkSession
    with scratch_scope(spark):
        examples = materialize_steps(
            spark, lambda: _sample_examples(docs, labels, max_examples)
        )
        vocabulary, *word_counts = _collect_vocabulary_counts(examples)
        idf = _compute_idf(docs, vocabulary)
        entries = _entries(examples, vocabulary)
    return _calibrate(
        spark, ToxicityModel(vocabulary, *word_counts, idf, *entries, neighbours)
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, evidence: int = 3
) -> DataFrame:
    """Add a ``score`` column, from 0 to 1, and an ``evidence`` column of the nearest examples and their cosines.

    The score depends only on the full text, so duplicate rows get the same score. A null or empty text is scored
    like one with only out-of-vocabulary words. Distance ties are broken by example id. Empty input gives empty
    output. Other columns pass through unless their name collides with an output column.
    """
    model_broadcast = _broadcast_model(docs.sparkSession, model)

    @F.arrow_udf(_SCORE_TYPE)
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _get_neighbour_index(model_broadcast)
        neighbour_type = pa.struct(
            {"doc_id": pa.int64(), "cosine": pa.float64(), "toxic_share": pa.float64()}
        )
        for texts in batches:
            results = []
            for row_slice in slice_by_size(texts):
                results += _map_distinct_vectors(
                    index.vectors(texts[row_slice]),
                    partial(index.judge, evidence=evidence),
                )
            yield pa.array(
                results,
                pa.struct(
                    {"score": pa.float64(), "evidence": pa.list_(neighbour_type)}
                ),
            )

    return restore_input_columns(
        pack_input_columns(docs, result=score_texts(_valid_text())).select(
            "row", "result.*"
        ),
        "score",
        "evidence",
    )
