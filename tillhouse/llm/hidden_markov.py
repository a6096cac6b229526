"""Score documents with a hidden Markov language model trained on the corpus using Baum-Welch.

The states emit *symbols*: every token that occurs at least three times in training gets its own, with no size cap.
Rarer and unseen tokens share ``_RARE_SYMBOL``, whose probability is split among them with add-one smoothing.

Only the emissions of the most frequent symbols, the *head*, are broadcast. The rest, the *tail*, are stored in a table
that grows with the corpus vocabulary. Texts are processed in blocks, and the blocks of one task form a
*group*. In each pass a group fetches the rows it needs and returns their counts, once for all of its blocks.
A pass processes the groups in waves, so that only one wave's texts and rows are on disk at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm import arrays, sharded_matrix
from tillhouse.llm.arrays import Batches
from tillhouse.llm.documents import CorpusScratch, checkpoint_result, select_texts
from tillhouse.llm.sharded_matrix import (
    make_update_record,
    list_to_numpy,
    pack_array,
    iter_records,
    unpack_array,
)
from tillhouse.operators.joins import union_all
from tillhouse.operators.running import with_row_number

STATES = 8
ITERATIONS = 5

# Maximum size of the head, whose symbol ids are stored in 16 bits.
_HEAD_SYMBOLS = 1 << 16
# Approximate symbols per tail shard. Head counts are summed in smaller shards, since every task updates most of them.
_SHARD_SYMBOLS = 1 << 16
_HEAD_SHARD_ROWS = 1 << 12
_BLOCK_BYTES = 2 * arrays.CHUNK_BYTES
# Maximum number of blocks per task.
_BLOCKS_PER_TASK = 8
_TASK_WAVES = 2
# Keep row groups small: Spark reads up to thousands of rows at once, and each block or shard takes megabytes.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
# Minimum count for a token to get its own symbol.
_MIN_COUNT = 3
# End-of-text token. Words are never empty, so it cannot collide with one.
_END_TOKEN = ""
_RARE_SYMBOL = 0
# Initial self-transition probability. Sticky states learn language and style within a few iterations.
_SELF_TRANSITION_PROB = 0.99
# Maximum number of steps in the forward and backward passes, regardless of text length.
_SEGMENT_LENGTH = 2048
# The product of this many probabilities does not underflow a double, even in a model of 10 ** 15 tokens.
_STEPS_UNSCALED = 8


class HiddenMarkovModel(NamedTuple):
    """Probabilities or expected counts: ``initial[state]``, transition ``moves[state, next]``, emission ``emits[symbol, state]``."""

    initial: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


class _ShardedModel(NamedTuple):
    """The full model. The emission probabilities for a row of ``tail`` are ``(row + prior) / totals``."""

    head: HiddenMarkovModel
    prior: np.ndarray
    totals: np.ndarray
    tail: DataFrame


class _Corpus(NamedTuple):
    """Encoded text ``blocks``, the non-head tokens each group ``uses``, and the number of ``tasks`` (one per group)."""

    blocks: DataFrame
    uses: DataFrame
    tasks: int

    def waves(self) -> list[_Corpus]:
        """Split the corpus into waves of similar size, unless there are enough cores to run all tasks at once."""
        if self.tasks <= self.blocks.sparkSession.sparkContext.defaultParallelism:
            return [self]
        group = col("group")
        tasks = math.ceil(self.tasks / _TASK_WAVES)

        def select_wave(df: DataFrame, index: int) -> DataFrame:
            return df.filter(group % _TASK_WAVES == index).withColumn(
                "group", floor(group / _TASK_WAVES)
            )

        return [
            _Corpus(select_wave(self.blocks, i), select_wave(self.uses, i), tasks)
            for i in range(_TASK_WAVES)
        ]


def score_documents(
    docs: DataFrame,
    held_out: Column,
    states: int = STATES,
    iterations: int = ITERATIONS,
    max_symbols: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Train on all documents for which ``held_out`` isn't true, and score every row.

    Tokens are the ASCII-lowercased words plus an end-of-text token. The result has ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two log10 probabilities of the whole text:
    ``base_score`` from an add-one unigram baseline, and ``score`` from the HMM. Both treat all unseen words as one
    token with count 0. ``max_symbols`` caps the model size, so that only the most frequent tokens get their own symbols.

    A null text has only the end token. Duplicate rows are counted in training and scored once per occurrence,
    regardless of id. Without training documents every score is 0. Other columns are ignored.
    """
    if max_symbols is not None and max_symbols < 1:
        raise ValueError("max_symbols must be at least 1")
    texts = select_texts(docs, coalesce(held_out, lit(False)).alias("held_out"))
    with CorpusScratch(docs.sparkSession) as scratch:
        partial_counts = (
            texts.filter(~col("held_out"))
            .select("text")
            .mapInArrow(_count_tokens, "token string, n long")
        )
        vocabulary = scratch.save(
            partial_counts.groupBy("token").agg(F.sum("n").alias("n"))
        )
        text_bytes = F.sum(col("n") * (octet_length("token") + 1))
        train_tokens, vocab_size, train_bytes = (
            vocabulary.agg(F.sum("n"), count("*"), text_bytes).fillna(0).first()
        )
        symbols, frequency_order = vocabulary.filter(col("n") >= _MIN_COUNT), [
            desc("n"),
            "token",
        ]
        if max_symbols is not None:
            symbols = scratch.save(
                symbols.orderBy(*frequency_order).limit(max_symbols - 1)
            )
        head = scratch.save(symbols.orderBy(*frequency_order).limit(_HEAD_SYMBOLS - 1))
        head_table = head.toArrow().sort_by(
            [("n", "descending"), ("token", "ascending")]
        )
        tokens, counts = (column.combine_chunks() for column in head_table.columns)
        counts = counts.to_numpy()
        n_symbols, symbol_mass = symbols.agg(
            count("*"), coalesce(F.sum(col("n") + 1), lit(0))
        ).first()
        rare_mass = train_tokens + vocab_size + 1 - symbol_mass
        n_tail = n_symbols - len(tokens)

        tail = scratch.save(
            _assign_shard_slots(
                symbols.join(broadcast(head), "token", "left_anti"), n_tail
            )
        )
        corpus = _build_corpus(
            _coalesce_texts(texts, train_bytes),
            tokens,
            vocabulary.join(tail.drop("n"), "token", "left"),
            scratch,
        )
        model = _initialize_model(
            np.append(rare_mass, counts + 1), tail, states, seed, scratch
        )
        for _ in range(iterations):
            model = _m_step(*_e_step(corpus, model, scratch), n_tail)

        scored = union_all(
            scratch.save(_forward_scores(wave, model, counts))
            for wave in corpus.waves()
        )
        n_tokens = col("n_tokens")
        rare_weight = col("rare_weight")
        return checkpoint_result(
            scored.select(
                "doc_id",
                "held_out",
                "n_tokens",
                "n_known",
                lit(train_tokens).cast("long").alias("train_tokens"),
                (
                    col("weight") - n_tokens * math.log10(train_tokens + vocab_size + 1)
                ).alias("base_score"),
                (
                    col("likelihood")
                    + rare_weight
                    - col("n_rare") * math.log10(rare_mass)
                ).alias("score"),
            )
        )


def log10_likelihoods(
    model: HiddenMarkovModel, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the exact log10 likelihood of each concatenated non-empty sequence with the scaled forward algorithm."""
    segments = _split_sequences(model, symbols, lengths)
    segment_order, token_order, steps = _batch_by_position(segments.lengths)
    forward = _forward(
        model, segments.priors[segment_order], symbols[token_order], steps
    )
    scales = np.empty(len(symbols))
    scales[token_order] = np.concatenate([scale for _, scale in forward])
    return arrays.segment_sums(np.log10(scales), lengths)


def expected_counts(
    model: HiddenMarkovModel, symbols: np.ndarray, lengths: np.ndarray
) -> HiddenMarkovModel:
    """Compute the expected initial-state, transition and emission counts with the forward-backward algorithm."""
    segments = _split_sequences(model, symbols, lengths)
    segment_order, token_order, steps = _batch_by_position(segments.lengths)
    segments = _Segments(*(column[segment_order] for column in segments))
    symbols, model = symbols[token_order], HiddenMarkovModel(
        *(param.astype(np.float32) for param in model)
    )
    state_probs = np.empty((len(symbols), len(model.initial)), np.float32)
    scales = np.empty((len(symbols), 1), np.float32)
    for step, (alpha, scale) in zip(
        steps, _forward(model, segments.priors.astype(np.float32), symbols, steps)
    ):
        state_probs[step], scales[step, 0] = alpha, scale

    # Count transitions across segment boundaries. Non-final segments are full length, so they end in the last step.
    last_alpha = state_probs[steps[-1]]
    transitions = (
        last_alpha.T
        @ (segments.outlooks * segments.goes_on[:, None])[: len(last_alpha)]
    )
    betas = (segments.outlooks @ model.moves.T).astype(np.float32)
    for step, prev_step in zip(steps[:0:-1], steps[-2::-1]):
        beta = betas[: step.stop - step.start]
        state_probs[step] *= beta
        weighted_beta = beta * model.emits.take(symbols[step], axis=0) / scales[step]
        transitions += state_probs[prev_step][: len(beta)].T @ weighted_beta
        np.matmul(weighted_beta, model.moves.T, out=beta)
    state_probs[steps[0]] *= betas
    emissions = np.empty(model.emits.shape)
    for state, posterior in enumerate(state_probs.T):
        emissions[:, state] = np.bincount(symbols, posterior, len(emissions))
    return HiddenMarkovModel(
        state_probs[steps[0]][segments.is_first].sum(axis=0, dtype=float),
        transitions * model.moves,
        emissions,
    )


class _Segments(NamedTuple):
    """Consecutive sequence segments, with the boundary conditions needed to run forward-backward on each independently."""

    lengths: np.ndarray
    is_first: np.ndarray
    goes_on: np.ndarray
    # State probabilities at the segment's first symbol, given all preceding symbols.
    priors: np.ndarray
    # Scaled backward messages: the likelihood ratio of all later symbols for each state that may follow the segment.
    outlooks: np.ndarray


def _split_sequences(
    model: HiddenMarkovModel, symbols: np.ndarray, lengths: np.ndarray
) -> _Segments:
    """Split long sequences into segments that can be processed as a batch, without changing the results."""
    counts = -(-lengths // _SEGMENT_LENGTH)
    offsets = arrays.concat_ranges(np.zeros_like(counts), counts) * _SEGMENT_LENGTH
    remaining = np.repeat(lengths, counts) - offsets
    sizes = np.minimum(remaining, _SEGMENT_LENGTH)
    is_first = offsets == 0
    has_next = remaining > _SEGMENT_LENGTH
    priors = np.tile(model.initial, (len(sizes), 1))
    backward_messages = np.ones((len(sizes), len(model.initial)))
    if (is_split := has_next | ~is_first).any():
        matrices = _transfer_matrices(
            model, symbols[np.repeat(is_split, sizes)], sizes[is_split]
        )
        transfers = dict(zip(np.flatnonzero(is_split), matrices))
        boundaries = np.flatnonzero(has_next)
        for i in boundaries:
            prior = priors[i] @ transfers[i]
            priors[i + 1] = prior / prior.sum()
        for i in boundaries[::-1]:
            message = transfers[i + 1] @ backward_messages[i + 1]
            backward_messages[i] = message / (priors[i + 1] @ message)
    return _Segments(sizes, is_first, has_next, priors, backward_messages)


def _transfer_matrices(
    model: HiddenMarkovModel, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute each sequence's probability, up to a scale factor, indexed by ``[first state, state after the sequence]``."""
    sequence_order, token_order, steps = _batch_by_position(lengths)
    symbols = symbols[token_order]
    products = np.repeat(np.eye(len(model.initial))[:, None], len(lengths), axis=1)
    for position, step in enumerate(steps):
        active = products[:, : step.stop - step.start]
        np.matmul(
            active * model.emits.take(symbols[step], axis=0), model.moves, out=active
        )
        if position % _STEPS_UNSCALED == 0:
            active /= active.sum(axis=0).sum(axis=1)[:, None]
    return products.swapaxes(0, 1)[np.argsort(sequence_order)]


def _batch_by_position(
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[slice]]:
    """Return the sequence order by descending length, the time-major token order, and its slice for each position.

    This vectorizes each step across all sequences, with the still-active sequences always first in the batch.
    """
    sequence_order = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    starts = arrays.lengths_to_offsets(lengths)[sequence_order]
    step_offsets = arrays.lengths_to_offsets(batch_sizes).tolist()
    token_order = starts[
        arrays.concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
    ] + arrays.segment_ids(batch_sizes)
    return (
        sequence_order,
        token_order,
        [slice(*bounds) for bounds in zip(step_offsets, step_offsets[1:])],
    )


def _forward(
    model: HiddenMarkovModel,
    priors: np.ndarray,
    symbols: np.ndarray,
    steps: list[slice],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each step's normalized forward probabilities and scale factor (the current symbol's conditional probability)."""
    ones = np.ones_like(model.initial)
    for step in steps:
        alpha = priors[: step.stop - step.start] * model.emits.take(
            symbols[step], axis=0
        )
        scale = alpha @ ones
        alpha /= scale[:, None]
        yield alpha, scale
        priors = alpha @ model.moves


def _count_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches, limit=_BLOCK_BYTES):
        words = arrays.split_words(pc.ascii_lower(chunk["text"]))
        yield pa.record_batch({"token": words.distinct, "n": np.bincount(words.codes)})
        yield pa.record_batch({"token": [_END_TOKEN], "n": [chunk.num_rows]})


def _assign_shard_slots(tail: DataFrame, size: int) -> DataFrame:
    """Assign each token the ``shard`` and ``slot`` that store its emissions."""
    sharded = tail.withColumn(
        "shard", pmod(xxhash64("token"), lit(size // _SHARD_SYMBOLS + 1)).cast("int")
    )
    return sharded.withColumn(
        "slot", row_number().over(Window.partitionBy("shard").orderBy("token")) - 1
    )


def _coalesce_texts(texts: DataFrame, size: int) -> DataFrame:
    """Coalesce about ``size`` bytes of text to roughly one group per partition, but not below the default parallelism."""
    n_partitions = max(texts.rdd.getNumPartitions(), 1)
    blocks_per_partition = size // (n_partitions * _BLOCK_BYTES) + 1
    partitions_per_group = max(_BLOCKS_PER_TASK // blocks_per_partition, 1)
    return texts.coalesce(
        max(
            math.ceil(n_partitions / partitions_per_group),
            texts.sparkSession.sparkContext.defaultParallelism,
        )
    )


def _build_corpus(
    texts: DataFrame, head: pa.Array, vocabulary: DataFrame, scratch: CorpusScratch
) -> _Corpus:
    """Encode the texts and collect token ``codes``, ``slots`` and ``counts`` by group and shard (null for rare tokens)."""
    # Persist the block ids with the rows, so they stay stable if a downstream task is retried.
    blocks = scratch.save(
        _encode_blocks(texts, head).withColumn("block", monotonically_increasing_id()),
        **_LARGE_ROW_PARQUET_OPTIONS,
    )
    blocks = blocks.withColumn("first_block", col("block") - col("place"))
    # One row per task. Consecutive ids ordered by size balance the waves and give each group its own task.
    groups = with_row_number(
        blocks.groupBy("first_block").count(),
        "group",
        scratch,
        ["count", "first_block"],
    )
    blocks = blocks.join(broadcast(groups.drop("count")), "first_block").drop(
        "first_block", "place"
    )

    exploded = blocks.select(
        "group", "block", "first_code", posexplode("tokens").alias("offset", "token")
    )
    token_codes = exploded.select(
        "group", "block", "token", (col("first_code") + col("offset")).alias("code")
    )
    # Rare tokens have no shard, so group them by block to bound the size of the collected lists.
    known_tokens = token_codes.join(vocabulary, "token").withColumn(
        "block", when(isnull("shard"), col("block"))
    )
    entry = struct(
        col("code").alias("codes"), col("slot").alias("slots"), col("n").alias("counts")
    )
    token_refs = (
        known_tokens.drop("token")
        .repartition("group", "shard", "block")
        .groupBy("group", "shard", "block")
    )
    token_refs = token_refs.agg(collect_list(entry).alias("all")).select(
        "group", "shard", "all.codes", "all.slots", "all.counts"
    )
    return _Corpus(
        blocks.drop("first_code", "tokens"),
        scratch.save(token_refs, **_LARGE_ROW_PARQUET_OPTIONS),
        max(groups.count(), 1),
    )


def _encode_blocks(texts: DataFrame, head: pa.Array) -> DataFrame:
    """Encode every few megabytes of text as one row of 16-bit ``symbols``, with head tokens numbered from 1.

    Other tokens are encoded as ``_RARE_SYMBOL``, with their group-wide codes in ``others``. ``place`` is the block's
    index in its group, and ``tokens`` lists the tokens new to the group, with consecutive codes from ``first_code``.
    """
    broadcast_tokens = texts.sparkSession.sparkContext.broadcast(head)

    def encode_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        seen_tokens = []
        for chunk in arrays.iter_chunks(batches, limit=_BLOCK_BYTES):
            if len(seen_tokens) == _BLOCKS_PER_TASK:
                seen_tokens = []
            block = _encode_block(chunk, broadcast_tokens.value, seen_tokens)
            seen_tokens.append(block["tokens"].values)
            yield block

    doc_fields = "doc_id array<long>, held_out array<boolean>, lengths array<long>"
    group_fields = "place long, first_code int, tokens array<string>"
    return texts.mapInArrow(
        encode_partition, f"{doc_fields}, symbols binary, others binary, {group_fields}"
    )


def _encode_block(
    chunk: pa.RecordBatch, head: pa.Array, seen_tokens: list[pa.Array]
) -> pa.RecordBatch:
    """Encode the next block of a group. ``seen_tokens`` holds the tokens introduced by each previous block."""
    words = arrays.split_words(pc.ascii_lower(chunk["text"]))
    tokens = pa.concat_arrays([words.distinct, pa.array([_END_TOKEN])])
    known_tokens = pa.chunked_array([head.cast(tokens.type), *seen_tokens])
    matches = pc.index_in(known_tokens, tokens)
    token_ids = np.full(len(tokens), -1, np.int32)
    token_ids[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
    is_new = token_ids < 0
    token_ids[is_new] = len(known_tokens) + np.arange(is_new.sum())
    token_ids = token_ids[
        np.insert(words.codes, np.cumsum(words.lengths), len(tokens) - 1)
    ]
    lengths = words.lengths + 1
    in_head = token_ids < len(head)
    return pa.record_batch(
        {
            **{
                name: arrays.to_list_array(chunk[name], [len(lengths)])
                for name in ("doc_id", "held_out")
            },
            "lengths": arrays.to_list_array(lengths, [len(lengths)]),
            "symbols": pack_array(
                np.where(in_head, token_ids + 1, _RARE_SYMBOL).astype("<u2")
            ),
            "others": pack_array((token_ids[~in_head] - len(head)).astype("<u4")),
            "place": [len(seen_tokens)],
            "first_code": np.int32([len(known_tokens) - len(head)]),
            "tokens": arrays.to_list_array(tokens.filter(is_new), [is_new.sum()]),
        }
    )


def _with_emissions(
    corpus: _Corpus, model: _ShardedModel, dtype: type, *more: DataFrame
) -> DataFrame:
    """Union the blocks with their tail emission rows and ``more``, partitioned by group with the blocks sorted last."""
    requests = corpus.uses.filter(isnotnull("shard"))
    combined = corpus.blocks
    for df in (
        sharded_matrix.fetch_slots(model.tail, requests, len(model.totals), dtype),
        *more,
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    partitioned = combined.repartitionById(corpus.tasks, col("group").cast("int"))
    return partitioned.sortWithinPartitions("group", asc_nulls_first("block"))


class _Group(NamedTuple):
    """The tail emission ``rows`` used by a group, and their ``slots`` in each shard, in the same order."""

    rows: np.ndarray
    slots: dict[int, np.ndarray]
    # Row index (or -1) and count by token code. Out-of-range codes are unseen tokens and clip to the last entry.
    row_of: np.ndarray
    count_of: np.ndarray


def _iter_groups(
    batches: Batches, dtype: type, states: int
) -> Iterator[tuple[_Group, Iterator[pa.StructScalar]]]:
    """Yield each group with a lazy iterator over its blocks."""
    for _, group_records in groupby(
        iter_records(batches), lambda record: record["group"].as_py()
    ):
        group = _build_group([], dtype, states)
        for is_block, records in groupby(
            group_records, lambda record: record["symbols"].is_valid
        ):
            if is_block:
                yield group, records
            else:
                group = _build_group(list(records), dtype, states)
                arrays.release_memory()


def _build_group(records: list[pa.StructScalar], dtype: type, states: int) -> _Group:
    size = (
        max((list_to_numpy(record["codes"]).max() for record in records), default=0) + 2
    )
    row_by_code = np.full(size, -1, np.int32)
    count_by_code = np.zeros(size, np.int64)
    values = [np.zeros(0, dtype)]
    slots = {}
    n_rows = 0
    for record in records:
        codes = list_to_numpy(record["codes"])
        if record["values"].is_valid:
            values.append(unpack_array(record["values"], dtype))
            slots[record["shard"].as_py()] = list_to_numpy(record["slots"]).copy()
            row_by_code[codes] = n_rows + np.arange(len(codes))
            n_rows += len(codes)
        else:
            count_by_code[codes] = list_to_numpy(record["counts"])
    return _Group(
        np.concatenate(values).reshape(-1, states), slots, row_by_code, count_by_code
    )


class _Block(NamedTuple):
    """A block's ``symbols`` and its local ``model``. Symbol ids cover the head first, then the ``used`` tail rows."""

    model: HiddenMarkovModel
    symbols: np.ndarray
    # Indices of the group's emission rows that the block needs.
    used: np.ndarray


def _decode_block(
    record: pa.StructScalar,
    group: _Group,
    head: HiddenMarkovModel,
    prior: np.ndarray,
    totals: np.ndarray,
) -> _Block:
    row_ids = group.row_of.take(unpack_array(record["others"], "<u4"), mode="clip")
    used_rows, local_ids = np.unique(row_ids[row_ids >= 0], return_inverse=True)
    symbols = unpack_array(record["symbols"], "<u2").astype(np.int32)
    non_head_symbols = np.full(len(row_ids), _RARE_SYMBOL, np.int32)
    non_head_symbols[row_ids >= 0] = len(head.emits) + local_ids
    symbols[symbols == _RARE_SYMBOL] = non_head_symbols
    return _Block(
        head._replace(
            emits=np.vstack([head.emits, (group.rows[used_rows] + prior) / totals])
        ),
        symbols,
        used_rows,
    )


def _initialize_model(
    weights: np.ndarray, tail: DataFrame, states: int, seed: int, scratch: CorpusScratch
) -> _ShardedModel:
    """Initialize each state's emissions to the unigram distribution with independent random noise."""

    def add_noise(unigrams: np.ndarray, rng_seed: int | list[int]) -> np.ndarray:
        return unigrams[:, None] * np.random.default_rng(rng_seed).uniform(
            0.25, 1.75, (len(unigrams), states)
        )

    def initialize_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        for record in iter_records(batches):
            shard = record["shard"].as_py()
            yield sharded_matrix.make_shard_record(
                shard, add_noise(list_to_numpy(record["n"]) + 1, [seed, shard + 1])
            )

    shards = tail.groupBy("shard").agg(
        sort_array(collect_list(struct("slot", "n")))["n"].alias("n")
    )
    tail_emissions = scratch.save(
        shards.mapInArrow(initialize_shards, sharded_matrix.SHARD_SCHEMA),
        **_LARGE_ROW_PARQUET_OPTIONS,
    )
    emissions = add_noise(weights, seed)
    transitions = (
        _SELF_TRANSITION_PROB * np.eye(states) + (1 - _SELF_TRANSITION_PROB) / states
    )
    totals = emissions.sum(axis=0) + _sum_columns(tail_emissions, states)
    head = HiddenMarkovModel(
        np.full(states, 1 / states), transitions, emissions / totals
    )
    return _ShardedModel(head, np.zeros(states), totals, tail_emissions)


def _sum_columns(table: DataFrame, states: int) -> np.ndarray:
    return np.array(
        table.agg(
            *[coalesce(F.sum(col("sums")[state]), lit(0.0)) for state in range(states)]
        ).first()
    )


def _e_step(
    corpus: _Corpus, model: _ShardedModel, scratch: CorpusScratch
) -> tuple[HiddenMarkovModel, DataFrame]:
    """Compute the expected counts for the head and the tail. Each task pre-aggregates the counts of its blocks."""
    broadcast_model = scratch.spark.sparkContext.broadcast(
        (model.head, model.prior, model.totals)
    )
    n_head_rows, states = np.vstack(model.head).shape
    # Head shards have negative ids.
    shard_offsets = {
        ~i: start for i, start in enumerate(range(0, n_head_rows, _HEAD_SHARD_ROWS))
    }

    def add_counts(
        record: pa.StructScalar,
        group: _Group,
        head_counts: np.ndarray,
        tail_counts: np.ndarray,
    ) -> None:
        lengths = list_to_numpy(record["lengths"])
        is_train = ~list_to_numpy(record["held_out"])
        if is_train.any():
            block = _decode_block(record, group, *broadcast_model.value)
            counts = np.vstack(
                expected_counts(
                    block.model,
                    block.symbols[np.repeat(is_train, lengths)],
                    lengths[is_train],
                )
            )
            head_counts += counts[:n_head_rows]
            tail_counts[block.used] += counts[n_head_rows:]

    def compute_partition_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
        head_counts = np.zeros((n_head_rows, states))
        for group, blocks in _iter_groups(batches, np.float32, states):
            tail_counts, start = np.zeros_like(group.rows), 0
            for record in blocks:
                add_counts(record, group, head_counts, tail_counts)
            for shard, slots in group.slots.items():
                yield make_update_record(
                    shard, slots, tail_counts[start : start + len(slots)]
                )
                start += len(slots)
        for shard, start in shard_offsets.items():
            if (rows := head_counts[start : start + _HEAD_SHARD_ROWS]).any():
                yield make_update_record(shard, np.arange(len(rows)), rows)

    sums = None
    for wave in corpus.waves():
        updates = (
            _with_emissions(wave, model, np.float32)
            .drop("doc_id")
            .mapInArrow(compute_partition_counts, sharded_matrix.UPDATE_SCHEMA)
        )
        sums = scratch.save(
            sharded_matrix.sum_updates(updates, states, onto=sums),
            **_LARGE_ROW_PARQUET_OPTIONS,
        )
    broadcast_model.destroy()
    head_sums = np.zeros((n_head_rows, states))
    for record in iter_records(sums.filter(col("shard") < 0).toArrow().to_batches()):
        rows = unpack_array(record["values"], np.float64).reshape(-1, states)
        head_sums[shard_offsets[record["shard"].as_py()] :][: len(rows)] = rows
    return HiddenMarkovModel(
        head_sums[0], head_sums[1 : 1 + states], head_sums[1 + states :]
    ), sums.filter(col("shard") >= 0)


def _m_step(counts: HiddenMarkovModel, tail: DataFrame, n_tail: int) -> _ShardedModel:
    """Re-estimate the model, spreading one pseudocount per row across the states to avoid zero probabilities."""
    initial = counts.initial + 1 / len(counts.initial)
    transitions = counts.moves + 1 / len(counts.initial)
    state_counts = counts.emits.sum(axis=0) + _sum_columns(tail, len(initial))
    prior = (state_counts + 1) / (state_counts + 1).sum()
    totals = state_counts + (len(counts.emits) + n_tail) * prior
    emissions = (counts.emits + prior) / totals
    head = HiddenMarkovModel(
        initial / initial.sum(),
        transitions / transitions.sum(axis=1)[:, None],
        emissions,
    )
    return _ShardedModel(head, prior, totals, tail)


def _forward_scores(
    corpus: _Corpus, model: _ShardedModel, head_counts: np.ndarray
) -> DataFrame:
    """Compute each document's log10 ``likelihood``, and its sums of log10(count + 1) over all tokens and rare tokens."""
    sc = corpus.blocks.sparkSession.sparkContext
    states = len(model.totals)
    broadcast_model = sc.broadcast(
        (np.append(0, head_counts), model.head, model.prior, model.totals)
    )

    def score_block(record: pa.StructScalar, group: _Group) -> pa.RecordBatch:
        count_by_symbol, *parameters = broadcast_model.value
        block = _decode_block(record, group, *parameters)
        lengths = list_to_numpy(record["lengths"])
        log_likelihoods = log10_likelihoods(block.model, block.symbols, lengths)
        head_symbols = unpack_array(record["symbols"], "<u2")
        non_head_codes = unpack_array(record["others"], "<u4")
        counts = count_by_symbol[head_symbols]
        counts[head_symbols == _RARE_SYMBOL] = group.count_of.take(
            non_head_codes, mode="clip"
        )
        weights = np.log10(counts + 1)
        is_rare = block.symbols == _RARE_SYMBOL
        return pa.record_batch(
            {
                **{name: record[name].values for name in ("doc_id", "held_out")},
                "n_tokens": lengths,
                "n_known": arrays.segment_sums(counts > 0, lengths),
                "n_rare": arrays.segment_sums(is_rare, lengths),
                "weight": arrays.segment_sums(weights, lengths),
                "rare_weight": arrays.segment_sums(weights * is_rare, lengths),
                "likelihood": log_likelihoods,
            }
        )

    def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for group, blocks in _iter_groups(batches, np.float64, states):
            for record in blocks:
                yield score_block(record, group)

    inputs = _with_emissions(
        corpus, model, np.float64, corpus.uses.select("group", "codes", "counts")
    )
    metric_fields = "n_tokens long, n_known long, n_rare long, weight double, rare_weight double, likelihood double"
    return inputs.mapInArrow(
        score_partition, f"doc_id long, held_out boolean, {metric_fields}"
    )
