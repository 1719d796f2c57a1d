"""A hashed maximum-entropy next-token model and its distributed training.

The softmax over the vocabulary is factored into a hierarchy of classes with single words as leaves, so a token
costs one small softmax for each step of its path in a `WordTree` (Goodman, "Classes for Fast Maximum Entropy
Training", 2001). Each n-gram and skip feature of the history is hashed to one row of weights per softmax (Mikolov et
al., "Strategies for Training Large Scale Neural Network Language Models", 2011). The biases are fixed at the unigram
distribution, so an untrained model is the unigram model, and training learns only what the history adds.
"""

from __future__ import annotations

import math
import platform
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import batched, groupby, pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logfold.llm.batches import lengths_to_offsets, mix64
from logfold.llm.word_tree import BRANCHING_FACTOR, WordTree
from logfold.session import materialize, scratch_dir, session_settings
from logfold.sources.outputs import stage

# Lookback distances for each feature: the bigram, the trigram, and two skip-grams.
FEATURE_TEMPLATES = ((1,), (1, 2), (2,), (1, 3))
HISTORY_LENGTH = max(map(max, FEATURE_TEMPLATES))
TOKENS_PER_ROW = 128
MIN_TABLE_BITS = 17
# Every training task holds the table, 512 MB at this size. A row index and a minibatch position then fill 32 bits.
MAX_TABLE_BITS = 22

_MINIBATCH_BITS = 10
_MINIBATCH_SIZE = 2**_MINIBATCH_BITS
_SCORING_BATCH_SIZE = 2 * _MINIBATCH_SIZE
_HASHING_BATCH_SIZE = 16 * _MINIBATCH_SIZE
_MINIBATCHES_PER_PLAN = 64
_LEARNING_RATE = 0.12
# Pseudo-count added to each row's occurrences to keep its first steps small.
_PRIOR_OCCURRENCES = 16
_MAX_WEIGHT_DELTA = 0.5
_MAX_LOGIT = 40.0
_ROWS_PER_MESSAGE = 256
_MESSAGES_PER_BATCH = 32
# Treats a row of weights as one element, so NumPy moves it with a single copy.
_ROW_DTYPE = np.dtype((np.void, 4 * BRANCHING_FACTOR))
_ONES = np.ones(BRANCHING_FACTOR, np.float32)
_MINIBATCH_POSITIONS = np.arange(_MINIBATCH_SIZE, dtype=np.uint32)
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_TEMPLATE_SALTS = mix64(
    np.arange(1, 1 + len(FEATURE_TEMPLATES), dtype=np.uint64) << np.uint64(32)
).astype(np.uint32)

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Each batch is buffered several times between Spark and Python, all off-heap and in addition to the weight table.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

_MANTISSA_BITS = np.finfo(np.float32).nmant
# Adding this rounds a small number to an integer, which ends up in the lowest bits of the sum.
_ROUNDING_BIAS = np.float32(1.5 * 2**_MANTISSA_BITS)
# Coefficients of a cubic approximation of 2 ** x on [-1/2, 1/2], highest degree first.
_EXP2_COEFFICIENTS = (0.05500893, 0.24221097, 0.69328293, 1.0)

# A float16's sign, exponent and mantissa, shifted into the float32 layout, read as its value times `_FLOAT16_SCALE`.
_FLOAT16_SHIFT = _MANTISSA_BITS - np.finfo(np.float16).nmant
_FLOAT16_MASK = np.uint32(1 << 31 | 0x7FFF << _FLOAT16_SHIFT)
_FLOAT16_SCALE = np.float32(
    2.0 ** (np.finfo(np.float32).minexp - np.finfo(np.float16).minexp)
)


def choose_table_bits(num_tokens: int) -> int:
    """Return the fewest table bits that give one row per `TOKENS_PER_ROW` tokens, clamped to the allowed range."""
    bits = (max(num_tokens - 1, 0) // TOKENS_PER_ROW).bit_length()
    return min(max(bits, MIN_TABLE_BITS), MAX_TABLE_BITS)


class Tokens(NamedTuple):
    """The tokens to predict: `numbers` holds their ids in the tree, and `places` their positions in `context`.

    `context` holds word hashes, with `HISTORY_LENGTH` zeros before each text to mark its start.
    """

    context: np.ndarray
    places: np.ndarray
    numbers: np.ndarray


class _Minibatch(NamedTuple):
    """A batch of tokens at one tree level, with their weight rows by template, bias rows (`shares`) and outcomes."""

    tokens: np.ndarray
    rows: np.ndarray
    shares: np.ndarray
    outcomes: np.ndarray


class _RepeatedRows(NamedTuple):
    """A minibatch's repeated `rows`, their `counts`, and the token indices of their `first` and `further` occurrences.

    `further` is sorted by row, and `lasts` holds the index of each row's last occurrence in it.
    """

    rows: np.ndarray
    counts: np.ndarray
    first: np.ndarray
    further: np.ndarray
    lasts: np.ndarray

    def sums(self, gradients: np.ndarray) -> np.ndarray:
        """Sum the token gradients for each repeated row."""
        # Later occurrences are added from a cumulative sum. The complex view processes two columns per pass.
        column_pairs = gradients.take(self.further, axis=0).view(np.complex64)
        cumulative = (
            column_pairs.cumsum(axis=0).view(np.float32).take(self.lasts, axis=0)
        )
        sums = gradients.take(self.first, axis=0) + cumulative
        sums[1:] -= cumulative[:-1]
        return sums


class _StepPlan(NamedTuple):
    """A minibatch's step sizes by template and token, plus its repeated rows and their clipped step sizes."""

    steps: np.ndarray
    repeats: _RepeatedRows
    repeated_steps: np.ndarray


class _Softmax(NamedTuple):
    """A minibatch's softmax: its weight rows, unnormalized probabilities (`odds`), their totals, and true outcomes.

    `weights` holds a copy of each template's rows, and `outcomes` holds flat indices into `odds`.
    """

    rows: np.ndarray
    weights: np.ndarray
    odds: np.ndarray
    totals: np.ndarray
    outcomes: np.ndarray

    def likelihoods(self) -> np.ndarray:
        return np.divide(self.odds.take(self.outcomes), self.totals, dtype=float)

    def errors(self) -> np.ndarray:
        """Return the gradient of each token's loss with respect to its logits."""
        gradients = _scale_rows(self.odds, 1 / self.totals)
        gradients.reshape(-1)[self.outcomes] -= 1
        return gradients


@dataclass(frozen=True)
class MaxEntModel:
    """The vocabulary `tree`, the hashed `weights`, and each row's count of training `occurrences`.

    Weights are transferred and used for scoring as float16. Only training needs a float32 `working_copy`.
    """

    tree: WordTree
    weights: np.ndarray
    occurrences: np.ndarray

    @classmethod
    def untrained(cls, tree: WordTree, table_bits: int) -> MaxEntModel:
        if not 1 <= table_bits <= MAX_TABLE_BITS:
            raise ValueError(
                f"The table of weights takes 1 to {MAX_TABLE_BITS} bits, not {table_bits}."
            )
        return cls(
            tree,
            np.zeros((2**table_bits, BRANCHING_FACTOR), np.float16),
            np.zeros(2**table_bits),
        )

    def working_copy(self) -> MaxEntModel:
        """Return a task-local float32 copy, aligned so that a weight row spans two cache lines instead of three."""
        buffer = np.empty((len(self.weights) + 1) * _ROW_DTYPE.itemsize, np.uint8)
        weights = np.ndarray(
            self.weights.shape,
            np.float32,
            buffer,
            offset=-buffer.ctypes.data % _ROW_DTYPE.itemsize,
        )
        weights[:] = self.weights
        return replace(self, weights=weights, occurrences=self.occurrences.copy())

    def _feature_rows(self, keys: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the weight row indices, by template and token, for the softmax at each token's node."""
        salted = keys ^ _hash_nodes(nodes)
        salted *= _GOLDEN_RATIO
        salted >>= 32 - (len(self.weights) - 1).bit_length()
        return salted

    def _softmax(self, batch: _Minibatch) -> _Softmax:
        weights = self.weights.take(batch.rows, axis=0)
        exp_logits = fast_exp(
            _add_weights(self.tree.log_shares.take(batch.shares, axis=0), weights)
        )
        return _Softmax(
            batch.rows, weights, exp_logits, exp_logits @ _ONES, batch.outcomes
        )

    def _minibatches(self, tokens: Tokens, size: int) -> Iterator[_Minibatch]:
        """Yield the tokens' paths in minibatches of at most `size`, one token chunk and tree level at a time."""
        word_hashes = mix64(tokens.context).astype(np.uint32)
        row_starts = np.arange(_HASHING_BATCH_SIZE) % size * BRANCHING_FACTOR
        for chunk in _batch_slices(len(tokens.places), _HASHING_BATCH_SIZE):
            keys = _hash_features(word_hashes, tokens.places[chunk])
            for active, nodes, children in self.tree.paths(tokens.numbers[chunk]):
                active_keys = (
                    keys if len(active) == keys.shape[1] else keys.take(active, axis=1)
                )
                rows = self._feature_rows(active_keys, nodes)
                bias_rows = self.tree.share_rows(nodes)
                token_indices = chunk.start + active
                outcomes = row_starts[: len(nodes)] + children
                for batch in _batch_slices(len(nodes), size):
                    yield _Minibatch(
                        token_indices[batch],
                        rows[:, batch],
                        bias_rows[batch],
                        outcomes[batch],
                    )

    def _factors(
        self, tokens: Tokens, batch_size: int
    ) -> Iterator[tuple[np.ndarray, _Softmax]]:
        """Yield the token indices and softmax of each minibatch at each tree level."""
        return (
            (batch.tokens, self._softmax(batch))
            for batch in self._minibatches(tokens, batch_size)
        )

    def log10_lift(self, tokens: Tokens) -> np.ndarray:
        """Return log10 of the ratio of each token's probability given its history to its unigram probability."""
        lifts = self.tree.total / self.tree.masses(tokens.numbers)
        for token_indices, softmax in self._factors(tokens, _SCORING_BATCH_SIZE):
            lifts[token_indices] *= softmax.likelihoods()
        return np.log10(lifts)

    def learn(self, tokens: Tokens) -> None:
        """Take one gradient step per minibatch, in place, on a working copy.

        A row's step size decays with the square root of its occurrence count. A row that fills a minibatch, as in a
        text of one repeated word, changes by at most `_MAX_WEIGHT_DELTA`.
        """
        # Random access to the counts is fastest in the narrowest dtype that these tokens cannot overflow.
        max_count = int(self.occurrences.max()) + len(
            tokens.numbers
        ) * self.tree.depth * len(FEATURE_TEMPLATES)
        occurrences = self.occurrences.astype(np.min_scalar_type(max_count))
        for batches in batched(
            self._minibatches(tokens, _MINIBATCH_SIZE), _MINIBATCHES_PER_PLAN
        ):
            for batch, plan in zip(
                batches,
                _plan_steps([batch.rows for batch in batches], occurrences),
                strict=True,
            ):
                self._step(self._softmax(batch), plan)
        self.occurrences[:] = occurrences

    def _step(self, softmax: _Softmax, plan: _StepPlan) -> None:
        gradients = softmax.errors()
        repeats = plan.repeats
        updated = self.weights.take(repeats.rows, axis=0) - _scale_rows(
            repeats.sums(gradients), plan.repeated_steps
        )
        # Most rows occur once. Update all rows as if they did, using the copy that the softmax already
        # gathered from the table, then overwrite the repeated ones.
        for weights, step_sizes in zip(softmax.weights, plan.steps, strict=True):
            weights -= _scale_rows(gradients, step_sizes)
        _put_rows(self.weights, softmax.rows, softmax.weights)
        _put_rows(self.weights, repeats.rows, updated)


def _plan_steps(
    minibatches: list[np.ndarray], occurrences: np.ndarray
) -> list[_StepPlan]:
    """Increment `occurrences` in place for each minibatch's rows, and precompute its step sizes and repeated rows.

    Every gradient step evicts the CPU caches, so planning many minibatches at once is much cheaper than between steps.
    """
    plans, increment = [], occurrences.dtype.type(1)
    for features, repeats in zip(
        minibatches, _find_repeated_rows(minibatches), strict=True
    ):
        rows = np.concatenate([*features, repeats.rows], dtype=np.intp)
        np.add.at(occurrences, rows[: features.size], increment)
        step_sizes = _compute_step_sizes(occurrences.take(rows))
        clipped = np.minimum(
            step_sizes[features.size :],
            _MAX_WEIGHT_DELTA / repeats.counts,
            dtype=np.float32,
        )
        plans.append(
            _StepPlan(
                step_sizes[: features.size].reshape(features.shape), repeats, clipped
            )
        )
    return plans


def _compute_step_sizes(occurrences: np.ndarray) -> np.ndarray:
    """Return each row's step size, given its occurrence count so far."""
    return (
        _LEARNING_RATE / np.sqrt(_PRIOR_OCCURRENCES + occurrences.astype(float))
    ).astype(np.float32)


def _scale_rows(matrix: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply each row by its factor. For rows this short, repeating the factors is faster than broadcasting them."""
    scaled = factors.repeat(BRANCHING_FACTOR).reshape(matrix.shape)
    scaled *= matrix
    return scaled


def _hash_features(word_hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return the hashes of the tokens' histories, indexed by template and token."""
    lagged_hashes = {
        distance: word_hashes.take(places - distance)
        for distance in range(1, HISTORY_LENGTH + 1)
    }
    keys = np.empty((len(FEATURE_TEMPLATES), len(places)), np.uint32)
    for key, template, salt in zip(
        keys, FEATURE_TEMPLATES, _TEMPLATE_SALTS, strict=True
    ):
        key[:] = salt
        for distance in template:
            key ^= lagged_hashes[distance]
            key *= _GOLDEN_RATIO
    return keys


def _hash_nodes(nodes: np.ndarray) -> np.ndarray:
    """Hash the node ids. Near the root there are far fewer nodes than tokens, so each is hashed only once."""
    count = nodes.max(initial=0) + 1
    if count < len(nodes):
        return mix64(np.arange(count, dtype=np.uint64)).astype(np.uint32).take(nodes)
    return mix64(nodes.astype(np.uint64)).astype(np.uint32)


def _batch_slices(count: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, count, size))


def _add_weights(
    logits: np.ndarray, template_weights: Sequence[np.ndarray]
) -> np.ndarray:
    """Add each template's weights to the logits, in place.

    NumPy casts float16 values one at a time on x86, which takes about as long as all the rest of scoring. Instead,
    this shifts the bits of a whole array into the float32 layout and accumulates the sum at the resulting scale.
    """
    if template_weights[0].dtype != np.float16:
        for weights in template_weights:
            logits += weights
        return logits
    logits *= _FLOAT16_SCALE
    bits = np.empty(logits.shape, np.uint32)
    for weights in template_weights:
        bits[:] = weights.view(np.int16)
        bits <<= _FLOAT16_SHIFT
        bits &= _FLOAT16_MASK
        logits += bits.view(np.float32)
    logits *= 1 / _FLOAT16_SCALE
    return logits


def _has_vectorized_exp() -> bool:
    return platform.machine() in ("x86_64", "AMD64")


def fast_exp(logits: np.ndarray) -> np.ndarray:
    """Return the exponential of float32 logits, accurate to within 0.011%. Overwrites `logits`."""
    if logits.min(initial=0) < -_MAX_LOGIT or logits.max(initial=0) > _MAX_LOGIT:
        logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
    return np.exp(logits, out=logits) if _has_vectorized_exp() else _cubic_exp(logits)


def _cubic_exp(logits: np.ndarray) -> np.ndarray:
    """Approximate the exponential, twice as fast as `np.exp` where that is not vectorized, as on ARM.

    A cubic gives the fractional power of two, and the integer part is added to the result's exponent bits.
    """
    fraction = np.multiply(logits, math.log2(math.e), out=logits)
    biased_integer = fraction + _ROUNDING_BIAS
    power = biased_integer - _ROUNDING_BIAS
    fraction -= power
    power.fill(_EXP2_COEFFICIENTS[0])
    for coefficient in _EXP2_COEFFICIENTS[1:]:
        power *= fraction
        power += coefficient
    bits = biased_integer.view(np.uint32)
    bits <<= _MANTISSA_BITS
    bits += power.view(np.uint32)
    return bits.view(np.float32)


def _put_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    matrix.view(_ROW_DTYPE).put(rows, values.view(_ROW_DTYPE))


def _find_repeated_rows(minibatches: list[np.ndarray]) -> Iterator[_RepeatedRows]:
    """Yield each minibatch's repeated rows, given its rows by template and token. All are searched in one pass."""
    sorted_keys = [
        np.sort(
            rows << _MINIBATCH_BITS | _MINIBATCH_POSITIONS[: rows.shape[1]], axis=None
        )
        for rows in minibatches
    ]
    offsets = lengths_to_offsets([len(part) for part in sorted_keys])
    keys = np.concatenate(sorted_keys)
    same_row = (keys[1:] ^ keys[:-1]) < _MINIBATCH_SIZE
    same_row[offsets[1:-1] - 1] = False
    repeat_indices = np.flatnonzero(same_row) + 1
    bounds = np.flatnonzero(
        np.diff(repeat_indices, prepend=-1, append=len(keys) + 1) > 1
    )
    first_indices = repeat_indices.take(bounds[:-1]) - 1
    counts = np.diff(bounds) + 1
    first_keys = keys.take(first_indices).astype(np.intp)
    repeat_keys = keys.take(repeat_indices).astype(np.intp)
    rows = first_keys >> _MINIBATCH_BITS
    first_tokens = first_keys & (_MINIBATCH_SIZE - 1)
    repeat_tokens = repeat_keys & (_MINIBATCH_SIZE - 1)
    for low, high in pairwise(first_indices.searchsorted(offsets).tolist()):
        repeats = repeat_tokens[bounds[low] : bounds[high]]
        run_ends = bounds[low + 1 : high + 1] - (bounds[low] + 1)
        yield _RepeatedRows(
            rows[low:high], counts[low:high], first_tokens[low:high], repeats, run_ends
        )


def _encode_message(block: int, moves: np.ndarray, occurrences: np.ndarray) -> dict:
    """Serialize a block's weight deltas (`moves`) as float16, along with its occurrence counts."""
    return {
        "block": block,
        "moves": moves.astype(np.float16).tobytes(),
        "occurrences": occurrences.tobytes(),
    }


def _batch_messages(messages: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    """Group messages into record batches, since passing a batch to Spark costs more than writing a message."""
    return (
        pa.RecordBatch.from_pylist(list(chunk))
        for chunk in batched(messages, _MESSAGES_PER_BATCH)
    )


def _decode_message(message: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(message["moves"], np.float16).reshape(
        -1, BRANCHING_FACTOR
    ), np.frombuffer(message["occurrences"])


def _block_slice(block: int) -> slice:
    return slice(block * _ROWS_PER_MESSAGE, (block + 1) * _ROWS_PER_MESSAGE)


def _iter_delta_messages(start: MaxEntModel, trained: MaxEntModel) -> Iterator[dict]:
    """Yield a delta message for every block in which training updated at least one row."""
    for block, rows in enumerate(_batch_slices(len(start.weights), _ROWS_PER_MESSAGE)):
        new_occurrences = trained.occurrences[rows] - start.occurrences[rows]
        if new_occurrences.any():
            yield _encode_message(
                block, trained.weights[rows] - start.weights[rows], new_occurrences
            )


def _average_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream each block's consecutive messages and average their deltas, weighted by occurrence count."""

    def average_block(block: int, group: Iterator[dict]) -> dict:
        weighted_sum, total = 0.0, 0.0
        for deltas, occurrences in map(_decode_message, group):
            weighted_sum = weighted_sum + deltas * occurrences[:, None]
            total = total + occurrences
        return _encode_message(
            block, weighted_sum / np.maximum(total, 1)[:, None], total
        )

    messages = (row.as_py() for batch in batches for row in batch.to_struct_array())
    return _batch_messages(
        starmap(average_block, groupby(messages, lambda message: message["block"]))
    )


def materialize_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and have Spark delete the shuffle files now rather than at a later garbage collection."""
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


@contextmanager
def temporary_step(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize_and_clean_shuffle`, but scoped to a `with` block. The staged files are deleted on exit."""
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        staged_files = stage(rows, scratch_dir(rows.sparkSession, "step"))
    try:
        yield staged_files.read(rows.schema)
    finally:
        staged_files.discard()


def train_round(
    model: MaxEntModel,
    texts: DataFrame,
    read: Callable[[Iterator[pa.RecordBatch]], Iterator[Tokens]],
) -> None:
    """Train a copy of the model on each partition in parallel, then apply the averaged weight deltas in place.

    This is the iterative parameter mixing of McDonald et al., "Distributed Training Strategies for the Structured
    Perceptron" (2010). Deltas are averaged in a shuffle keyed by row block and collected one partition at a time.
    A failed task simply restarts from the broadcast model.
    """
    # Plain arrays are written to the broadcast without an in-memory copy.
    broadcast_arrays = texts.sparkSession.sparkContext.broadcast(
        (model.weights, model.occurrences)
    )
    tree = model.tree
    schema = "block BIGINT, moves BINARY, occurrences BINARY"

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A reused worker still holds the memory that Arrow allocated for its earlier tasks.
        pa.default_memory_pool().release_unused()
        initial_model = MaxEntModel(tree, *broadcast_arrays.value)
        local_model = initial_model.working_copy()
        for tokens in read(batches):
            local_model.learn(tokens)
        yield from _batch_messages(_iter_delta_messages(initial_model, local_model))

    deltas_by_block = (
        texts.mapInArrow(train_partition, schema)
        .repartition("block")
        .sortWithinPartitions("block")
    )
    averaged = deltas_by_block.mapInArrow(_average_deltas, schema)
    with session_settings(texts.sparkSession, _SMALL_ARROW_BATCH_CONF), temporary_step(
        averaged
    ) as messages:
        for message in messages.toLocalIterator():
            deltas, new_occurrences = _decode_message(message)
            model.weights[_block_slice(message["block"])] += deltas
            model.occurrences[_block_slice(message["block"])] += new_occurrences
    broadcast_arrays.destroy()
