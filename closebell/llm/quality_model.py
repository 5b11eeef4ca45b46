"""Document quality scoring with a factorisation machine (Rendle, 2010).

Each feature has a linear weight and a latent factor vector, and the interaction of two features is the dot product of
their vectors. The sum over all pairs equals half the difference between the square of the sum and the sum of squares,
so scoring is linear rather than quadratic in a document's number of features.

Training uses iterative parameter mixing: each shard of examples runs AdaGrad from the same model, and Spark averages
the parameter deltas. The model has a fixed size of under 3 MB, and nothing else is collected to the driver.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from closebell.functions.matrices import to_matrix, to_vectors
from closebell.llm import arrays
from closebell.llm.documents import null_to_empty, text_job
from closebell.llm.quality_features import (
    NUM_FEATURES,
    METADATA_BUCKETS,
    SparseRows,
    describe,
)
from closebell.sources.scratch import workspace

MAX_EXAMPLES = 32_768
NUM_FACTORS = 8
NUM_ROUNDS = 3

_SLICE_BYTES = 1 << 20
_ENTRIES_PER_SHARD = 1 << 21
_STEPS_PER_ROUND = 200
_BATCH_ROWS = 32
_WEIGHT_RATE = 0.3
_FACTOR_RATE = 0.05
_DECAY = 1e-4
_INITIAL_ACCUMULATOR = 0.01
_DELTAS_SCHEMA = "feature int, change array<float>"


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with one row of ``parameters`` per feature: weight, then factors. The last row's weight is the bias."""

    parameters: np.ndarray

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Return each row's raw score, before the sigmoid."""
        return self._forward(rows)[0]

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active feature indices (bias last) and the gradient of the mean logistic loss for each."""
        log_odds, terms, sums = self._forward(rows)
        errors = (_sigmoid(log_odds) - labels) / len(labels)
        row_indices = arrays.parent_indices(np.diff(rows.offsets))
        entry_gradients = sums[row_indices] - terms
        entry_gradients[:, 0] = 1
        entry_gradients *= (errors[row_indices] * rows.values)[:, None]
        features, inverse = np.unique(rows.features, return_inverse=True)
        gradient = np.column_stack(
            [
                np.bincount(inverse, column, len(features) + 1)
                for column in entry_gradients.T
            ]
        )
        gradient[-1, 0] = errors.sum()
        return np.append(features, len(self.parameters) - 1), gradient

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features, axis=0) * rows.values[:, None]
        sums = rows.sums(terms)
        factor_terms = terms[:, 1:]
        sums_of_squares = rows.sums(np.einsum("ij,ij->i", factor_terms, factor_terms))
        interactions = (np.square(sums[:, 1:]).sum(axis=1) - sums_of_squares) / 2
        return self.parameters[-1, 0] + sums[:, 0] + interactions, terms, sums


def fit_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    *,
    max_examples: int = MAX_EXAMPLES,
    num_factors: int = NUM_FACTORS,
    num_rounds: int = NUM_ROUNDS,
) -> FactorisationMachine:
    """Fit a model to ``label`` (0 or 1) on a hash-based sample of at most ``max_examples`` labelled documents.

    ``metadata`` holds categorical expressions over the document columns; null is its own category. Null labels and
    labels with no matching document are ignored, and multiple labels for an id are averaged. Documents are
    deduplicated by id, keeping the text that sorts first. With no training examples, every score is 0.5.
    """
    spark = documents.sparkSession
    labelled = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    labelled = labelled.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = labelled.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    inputs = documents.select(
        "doc_id",
        struct(null_to_empty("text").alias("text"), _hash_metadata(metadata)).alias(
            "input"
        ),
    )
    train_df = (
        inputs.join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("input").alias("input"))
    )
    train_df = train_df.select(xxhash64("doc_id").alias("key"), "label", "input.*")

    parameters = np.zeros((NUM_FEATURES + 1, num_factors + 1), np.float32)
    with text_job(spark), workspace(spark, "quality") as store:
        examples = store(
            train_df.mapInArrow(
                _featurize_batches,
                "key long, label double, features binary, values binary",
            )
        )
        num_entries = examples.agg(F.sum(length("features") / 4)).first()[0]
        if not num_entries:
            return FactorisationMachine(parameters)
        parameters[:, 1:] = np.random.default_rng(0).normal(
            0, 0.01, (NUM_FEATURES + 1, num_factors)
        )
        for round_number in range(num_rounds):
            parameters = _run_mixing_round(
                examples,
                math.ceil(num_entries / _ENTRIES_PER_SHARD),
                parameters,
                round_number,
            )
    return FactorisationMachine(parameters)


def score(
    spark: SparkSession,
    model: FactorisationMachine,
    text: Column,
    metadata: Sequence[Column] = (),
) -> Column:
    """Return the probability of label 1 for a full text. ``metadata`` must match the categories used in training.

    Rows are scored independently, so duplicate rows get the same score and other columns have no effect. Null text
    is scored as an empty string.
    """
    broadcast_params = spark.sparkContext.broadcast(model.parameters)

    @arrow_udf("double")
    def predict_probability(texts: pa.Array, buckets: pa.Array) -> pa.Array:
        local_model = FactorisationMachine(broadcast_params.value)
        scores = np.empty(len(texts))
        for chunk in arrays.text_slices(texts, _SLICE_BYTES):
            scores[chunk] = _sigmoid(
                local_model.log_odds(describe(texts[chunk], to_matrix(buckets[chunk])))
            )
        return pa.array(scores)

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter and column using the score.
    return predict_probability.asNondeterministic()(
        null_to_empty(text), _hash_metadata(metadata)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds.astype(np.float64) / 2)) / 2


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    hashes = (
        xxhash64(lit(index), value.cast("string"))
        for index, value in enumerate(metadata)
    )
    return (
        array(*(pmod(value, lit(METADATA_BUCKETS)) for value in hashes))
        .cast("array<long>")
        .alias("buckets")
    )


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, _SLICE_BYTES):
        rows = describe(batch["text"], to_matrix(batch["buckets"]))
        features = arrays.pack_records(rows.features, rows.offsets)
        values = arrays.pack_records(rows.values, rows.offsets)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "label": batch["label"],
                "features": features,
                "values": values,
            }
        )


def _run_mixing_round(
    examples: DataFrame, num_shards: int, parameters: np.ndarray, round_number: int
) -> np.ndarray:
    broadcast_params = examples.sparkSession.sparkContext.broadcast(parameters)
    sharded = (
        examples.withColumn("shard", pmod("key", lit(num_shards)))
        .repartition(num_shards, "shard")
        .groupBy("shard")
    )
    deltas = sharded.applyInArrow(
        lambda shard: _train_shard(shard, broadcast_params, round_number),
        _DELTAS_SCHEMA,
    )
    means = array(
        *(
            F.sum(col("change")[column]) / num_shards
            for column in range(parameters.shape[1])
        )
    )
    mean_deltas = deltas.groupBy("feature").agg(means.alias("change")).toArrow()
    broadcast_params.destroy()
    updated = parameters.copy()
    updated[mean_deltas["feature"].to_numpy()] += to_matrix(mean_deltas["change"])
    return updated


def _train_shard(
    shard: pa.Table, initial_params: Broadcast, round_number: int
) -> pa.Table:
    """Return parameter deltas after a fixed number of AdaGrad steps. Shuffling is seeded, so task retries match."""
    shard = shard.sort_by("key")
    features, lengths = arrays.unpack_records(shard["features"], np.int32)
    examples = SparseRows(
        arrays.lengths_to_offsets(lengths),
        features,
        arrays.unpack_records(shard["values"], np.float32)[0],
    )
    labels = shard["label"].to_numpy()
    model = FactorisationMachine(initial_params.value.copy())
    accumulator = np.full_like(model.parameters, _INITIAL_ACCUMULATOR)
    learning_rates = (
        np.append(_WEIGHT_RATE, np.full(accumulator.shape[1] - 1, _FACTOR_RATE))
        / 2**round_number
    )
    order = np.random.default_rng(round_number).permutation(len(labels))
    for batch_indices in np.resize(
        order, (_STEPS_PER_ROUND, min(_BATCH_ROWS, len(labels)))
    ):
        active_features, gradient = model.gradient(
            examples.take(batch_indices), labels[batch_indices]
        )
        gradient += _DECAY * model.parameters[active_features]
        accumulator[active_features] += np.square(gradient)
        model.parameters[active_features] -= (
            learning_rates * gradient / np.sqrt(accumulator[active_features])
        )
    delta = model.parameters - initial_params.value
    updated_features = np.union1d(np.flatnonzero(delta.any(axis=1)), [len(delta) - 1])
    return pa.table(
        {
            "feature": updated_features.astype(np.int32),
            "change": to_vectors(delta[updated_features]),
        }
    )
