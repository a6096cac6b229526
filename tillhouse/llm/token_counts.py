"""Compute token counts for a unigram tokenizer without materializing the tokens.

The best score of a prefix doesn't depend on what follows it. Each task therefore builds a trie of the distinct
pre-tokens in a chunk of text and runs the Viterbi forward pass once per node instead of once per byte. A pre-token's
terminal node holds its token count, and a document's count is the sum over its pre-tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, when

from tillhouse.llm import arrays
from tillhouse.llm.arrays import Batches
from tillhouse.llm.documents import select_texts

# An out-of-vocabulary byte counts as one token, with a log probability this far below that of the rarest piece.
FALLBACK_PENALTY = 10.0
# Log probabilities are summed as integer multiples of this unit so that ties are exact.
SCORE_UNIT = 1e-6

_SPACE = ord(" ")


def read_unigram_scores(path: str) -> dict[bytes, float]:
    """Read each piece's natural log probability from a SentencePiece model, replacing word markers with spaces.

    Unigram models store log probabilities. BPE models only store ranks, so their scores are derived from Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        piece
        for piece in range(model.get_piece_size())
        if not any(check(piece) for check in special_checks)
    ]
    scores = np.array([model.get_score(piece) for piece in ids])
    if np.array_equal(scores, scores.round()):
        weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(weights / weights.sum())
    return dict(
        zip(
            [piece.replace("▁", " ").encode() for piece in model.id_to_piece(ids)],
            scores.tolist(),
        )
    )


def count_tokens(
    docs: DataFrame, scores: Mapping[bytes, float], space_in_front: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and the ``log_probability`` of the best segmentation for each row.

    Text is pre-tokenized at each space that doesn't follow another space, and at any boundary no piece can span, which
    keeps pre-tokens short in scripts without spaces. As in SentencePiece, a space is prepended to non-empty text
    unless ``space_in_front`` is false. Ties between segmentations are broken by the fewest tokens.

    Null text has zero tokens, and null or duplicate ids are passed through. Other columns are ignored. No shuffle is
    required, and the result doesn't depend on how the texts are chunked.
    """
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
        (_build_byte_pair_mask(scores), *_build_vocab_trie(scores))
    )

    def count_partition_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        byte_pair_mask, *trie = vocab_broadcast.value
        for chunk in arrays.iter_chunks(batches):
            pre_tokens = _pre_tokenize(chunk["text"], byte_pair_mask)
            costs, counts = _score_best_segmentations(pre_tokens.distinct, *trie)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": arrays.segment_sums(
                        counts[pre_tokens.codes], pre_tokens.lengths
                    ),
                    "log_probability": -arrays.segment_sums(
                        costs[pre_tokens.codes], pre_tokens.lengths
                    )
                    * SCORE_UNIT,
                }
            )

    texts = select_texts(docs)
    if space_in_front:
        texts = texts.withColumn(
            "text", when(col("text") != "", concat(lit(" "), "text")).otherwise("")
        )
    return texts.mapInArrow(
        count_partition_tokens, "doc_id long, n_tokens long, log_probability double"
    )


def _build_vocab_trie(scores: Mapping[bytes, float]) -> tuple[np.ndarray, np.ndarray]:
    """Build the vocabulary trie as sorted edges (``256 * state + byte``) and the cost of the piece each completes.

    The root is state 0, and edge ``i`` leads to state ``i + 1``. Edges that don't complete a piece have cost -1.
    """
    if any(score > 0 for score in scores.values()):
        raise ValueError("scores must be log probabilities")
    fallback = min(scores.values(), default=0.0) - FALLBACK_PENALTY
    scores = {bytes([byte]): fallback for byte in range(256)} | dict(scores)
    prefixes = sorted(
        {piece[:end] for piece in scores for end in range(len(piece) + 1)},
        key=lambda x: (len(x), x),
    )
    states = {prefix: state for state, prefix in enumerate(prefixes)}
    edges = [256 * states[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
    costs = [
        round(-scores[prefix] / SCORE_UNIT) if prefix in scores else -1
        for prefix in prefixes[1:]
    ]
    return np.array(edges), np.array(costs)


def _build_byte_pair_mask(pieces: Iterable[bytes]) -> np.ndarray:
    """Build a mask, indexed by ``256 * first + second``, of the adjacent byte pairs allowed within a token."""
    mask = np.zeros((256, 256), bool)
    for pair in {pair for piece in pieces for pair in pairwise(piece)}:
        mask[pair] = pair[0] == _SPACE or pair[1] != _SPACE
    return mask.ravel()


def _pre_tokenize(texts: pa.Array, byte_pair_mask: np.ndarray) -> arrays.TokenizedTexts:
    data, offsets = arrays.string_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~byte_pair_mask[data[:-1] * np.uint16(256) + data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pre_tokens = arrays.to_binary_array(data, boundaries).dictionary_encode()
    return arrays.TokenizedTexts(
        pre_tokens.indices.to_numpy(),
        pre_tokens.dictionary,
        np.diff(boundaries.searchsorted(offsets)),
    )


def _score_best_segmentations(
    words: pa.Array, edges: np.ndarray, piece_costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cost and token count of each word's best segmentation, building the word trie level by level.

    Each node has a contiguous run of partial piece *matches*. A match stores its state in the vocabulary trie and
    the cost and count of the preceding tokens. A node's first match is the one that starts at that node.
    """
    data, offsets = arrays.string_buffers(words)
    terminal_costs, terminal_counts = np.zeros((2, len(words)), np.int64)
    active = np.arange(len(words))
    positions = offsets[:-1]
    nodes = np.zeros(len(words), np.int64)
    match_offsets, (states, costs, counts) = np.array([0, 1]), np.zeros(
        (3, 1), np.int64
    )
    while len(active):
        children, nodes = np.unique(256 * nodes + data[positions], return_inverse=True)
        parents, labels = np.divmod(children, 256)

        n_matches = np.diff(match_offsets)[parents]
        match_ids = arrays.concat_ranges(match_offsets[parents], n_matches)
        child_ids = arrays.segment_ids(n_matches)
        transitions = 256 * states[match_ids] + labels[child_ids]
        edge_ids = np.minimum(edges.searchsorted(transitions), len(edges) - 1)
        valid = np.flatnonzero(edges[edge_ids] == transitions)
        match_ids = match_ids[valid]
        child_ids = child_ids[valid]
        edge_ids = edge_ids[valid]
        costs = costs[match_ids]
        counts = counts[match_ids]

        # Byte fallback makes every single byte a piece, so at least one match ends at each node.
        starts = np.flatnonzero(arrays.change_mask(child_ids))
        totals = np.where(
            piece_costs[edge_ids] < 0,
            np.iinfo(np.int64).max,
            costs + piece_costs[edge_ids],
        )
        min_costs = np.minimum.reduceat(totals, starts)
        min_counts = (
            np.minimum.reduceat(
                np.where(totals == min_costs[child_ids], counts, len(data)), starts
            )
            + 1
        )

        match_offsets = np.append(
            starts + np.arange(len(starts)), len(child_ids) + len(starts)
        )
        matches = np.zeros((3, match_offsets[-1]), np.int64)
        matches[1:, match_offsets[:-1]] = min_costs, min_counts
        matches[:, np.arange(len(child_ids)) + child_ids + 1] = (
            edge_ids + 1,
            costs,
            counts,
        )
        states, costs, counts = matches

        positions = positions + 1
        done = positions == offsets[active + 1]
        terminal_costs[active[done]], terminal_counts[active[done]] = (
            min_costs[nodes[done]],
            min_counts[nodes[done]],
        )
        active = active[~done]
        positions = positions[~done]
        nodes = nodes[~done]
    return terminal_costs, terminal_counts
