"""Score documents by cross-entropy difference.

Based on Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010). A target n-gram model is
trained on the target documents and a background model on all documents. Both use the same vocabulary, order and
smoothing, and the background counts are scaled to the target size, so the score reflects only differences in content.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
)

from ratebook.llm.batches import (
    slice_batches,
    lengths_to_offsets,
    find_run_boundaries,
    split_words,
)
from ratebook.llm.corpus import sanitize_text
from ratebook.llm.corpus_counts import (
    FAN_IN,
    PARTIAL_COUNTS_SCHEMA,
    Tally,
    merge_counts,
    to_record_batch,
    limbs_to_keys,
    compute_global_counts,
    compress_ints,
    sort_keys,
    decompress_ints,
)
from ratebook.workspace import materialize

_MAX_ORDER = 3
# An n-gram key is its bit-packed token ids. Ids start at 1, so keys of different orders never collide.
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 1, 2, 3
_LIMB_BITS = 63
_MIN_WORD_COUNT = 2
BROADCAST_SHARE = 5e-7
_BLOCK_SCHEMA = """doc_ids array<long>, is_target array<boolean>, lengths array<long>, tokens binary,
    rare_words array<string>, target_tokens long, all_tokens long"""
_SCORE_SCHEMA = "doc_id long, is_target boolean, n_words long, target_loss double, background_loss double, score double"


def _tokenize_words(batch: pa.RecordBatch) -> tuple[pa.DictionaryArray, np.ndarray]:
    return split_words(pc.utf8_lower(batch["text"]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, _ in map(_tokenize_words, slice_batches(batches)):
        yield pa.record_batch(
            {"word": words.dictionary, "uses": np.bincount(words.indices)}
        )


class Vocabulary(NamedTuple):
    """A vocabulary of ``size`` words, split by frequency.

    ``head`` holds the frequent words in token id order; ``tail`` holds the rest as ``word`` and ``token`` columns.
    """

    head: pa.Array
    tail: DataFrame
    size: int
    token_bits: int


def shared_vocabulary(
    target_docs: DataFrame,
    min_word_share: float = 0.0,
    broadcast_share: float = BROADCAST_SHARE,
) -> Vocabulary:
    """Build a vocabulary of the lowercased words that occur at least twice in ``target_docs``.

    Words with a relative frequency below ``min_word_share`` are excluded. Those at or above ``broadcast_share`` form
    the head, which is sorted by descending frequency and holds at most ``1 / broadcast_share`` words. The remaining
    words are never collected to the driver.
    """
    partial_counts = target_docs.select(sanitize_text()).mapInArrow(
        _count_words, "word string, uses long"
    )
    aggregated = partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    # The low 33 bits of monotonically_increasing_id() are the row number within the partition.
    position_columns = {
        "part": spark_partition_id(),
        "place": monotonically_increasing_id() % 2**33,
    }
    word_counts = materialize(aggregated.withColumns(position_columns), "target-words")
    total_words, num_partitions = (
        value or 0
        for value in word_counts.agg(F.sum("uses"), F.max("part") + 1).first()
    )
    vocab_words = word_counts.filter(
        col("uses") >= max(_MIN_WORD_COUNT, min_word_share * total_words)
    )
    is_frequent = col("uses") >= broadcast_share * total_words
    frequent_words = vocab_words.filter(is_frequent).select("word", "uses").toArrow()
    head = frequent_words.sort_by([("uses", "descending"), ("word", "ascending")])[
        "word"
    ].combine_chunks()
    first_rare = _FIRST_WORD + len(head)
    tail = vocab_words.filter(~is_frequent).select(
        "word", expr(f"{first_rare} + place * {num_partitions} + part AS token")
    )
    tail_size, max_token = tail.agg(count("*"), F.max("token")).first()
    return Vocabulary(
        head, tail, len(head) + tail_size, (max_token or first_rare).bit_length()
    )


def _encode_blocks(
    head: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each slice of documents as one row of concatenated token ids, with a boundary token after each document.

    Words outside ``head`` are listed once in ``rare_words`` and, in that order, get temporary ids after the head's.
    """
    for batch in slice_batches(batches):
        words, offsets = _tokenize_words(batch)
        head_indices = (
            pc.index_in(words.dictionary, head.value).fill_null(-1).to_numpy()
        )
        is_rare = head_indices < 0
        local_ids = _FIRST_WORD + np.where(
            is_rare, len(head.value) + lengths_to_offsets(is_rare)[:-1], head_indices
        )
        tokens = np.insert(local_ids[words.indices], offsets[1:], _BOUNDARY)
        lengths = np.diff(offsets) + 1
        is_target = batch["is_target"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "is_target": [is_target],
                "lengths": [lengths],
                "tokens": [compress_ints(tokens)],
                "rare_words": pa.ListArray.from_arrays(
                    [0, is_rare.sum()], words.dictionary.filter(is_rare)
                ),
                "target_tokens": [lengths[is_target].sum()],
                "all_tokens": [len(tokens)],
            }
        )


def _look_up_rare_words(blocks: DataFrame, tail: DataFrame) -> DataFrame:
    """Replace ``rare_words`` with ``rare_tokens``: the index and token id of each rare word found in ``tail``."""

    def pack_rare_tokens(matches: pa.Table) -> pa.Table:
        pairs = np.stack(
            [
                column.to_numpy()
                for column in matches.sort_by("pos").select(["pos", "token"]).columns
            ]
        )
        return pa.table(
            {"owner": matches["owner"][:1], "rare_tokens": [compress_ints(pairs)]}
        )

    rare_words = blocks.select("owner", posexplode("rare_words").alias("pos", "word"))
    matches_by_block = rare_words.join(tail, "word").drop("word").groupBy("owner")
    rare_tokens = materialize(
        matches_by_block.applyInArrow(
            pack_rare_tokens, "owner long, rare_tokens binary"
        ),
        "rare-tokens",
    )
    return blocks.drop("rare_words").join(rare_tokens, "owner", "left")


class _NgramBlock:
    """The n-grams of one row from :func:`_look_up_rare_words`, whose temporary token ids start at ``first_rare``."""

    def __init__(self, row: dict, first_rare: int, token_bits: int):
        local_ids = decompress_ints(row["tokens"])
        local_to_global = np.arange(local_ids.max() + 1)
        local_to_global[first_rare:] = _UNKNOWN
        if row["rare_tokens"] is not None:
            rare_indices, rare_token_ids = decompress_ints(row["rare_tokens"]).reshape(
                2, -1
            )
            local_to_global[first_rare + rare_indices] = rare_token_ids
        self.tokens = local_to_global[local_ids]
        self.token_bits = token_bits
        self.lengths = np.array(row["lengths"])
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self.document_at = np.repeat(np.arange(len(self.lengths)), self.lengths)
        # Per-document flags: whether it contributes to the target model and to the background model.
        self.feeds = np.column_stack(
            [row["is_target"], np.ones(len(self.lengths), np.int64)]
        )

    def sorted_ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sorted n-gram keys and their end positions for each n from 1 to ``order``."""
        lagged_tokens = self.tokens
        tokens_per_limb = _LIMB_BITS // self.token_bits
        limbs = np.zeros(
            (len(lagged_tokens), math.ceil(order / tokens_per_limb)), np.int64
        )
        for lag in range(order):
            if lag:
                lagged_tokens = np.roll(lagged_tokens, 1)
                lagged_tokens[self.starts] = _BOUNDARY
            limb, slot = divmod(lag, tokens_per_limb)
            limbs[:, -1 - limb] |= lagged_tokens << slot * self.token_bits
            yield sort_keys(limbs_to_keys(limbs))

    def tally(self, order: int) -> Tally:
        keys, counts = [], []
        for ngrams, positions in self.sorted_ngrams(order):
            run_starts = find_run_boundaries(ngrams)[:-1]
            keys.append(ngrams[run_starts])
            counts.append(
                np.add.reduceat(self.feeds[self.document_at[positions]], run_starts)
            )
        return Tally(np.concatenate(keys), np.concatenate(counts))

    def counts_elsewhere(self, order: int, totals: Tally) -> Iterator[np.ndarray]:
        """Yield each model's leave-one-document-out count of the n-gram at each position, for n from 1 to ``order``."""
        for ngrams, positions in self.sorted_ngrams(order):
            doc_indices = self.document_at[positions]
            key_indices = np.searchsorted(totals.keys, ngrams)
            in_doc_counts = np.diff(
                find_run_boundaries(key_indices * len(self.lengths) + doc_indices)
            )
            counts = np.empty((len(ngrams), 2))
            counts[positions] = (
                totals.counts[key_indices]
                - np.repeat(in_doc_counts, in_doc_counts)[:, None]
                * self.feeds[doc_indices]
            )
            yield counts

    def token_losses(
        self,
        totals: Tally,
        sizes: np.ndarray,
        num_token_types: int,
        order: int,
        prior: float,
    ) -> np.ndarray:
        """Return each model's per-token log loss in bits. ``sizes`` holds each model's training token count."""
        scale = np.array([1, sizes[0] / sizes[1]])
        probs = 1 / num_token_types
        prior_weight = num_token_types
        context_counts = (sizes - self.feeds * self.lengths[:, None])[self.document_at]
        other_doc_counts = None
        for counts in self.counts_elsewhere(order, totals):
            probs = (scale * counts + prior_weight * probs) / (
                scale * context_counts + prior_weight
            )
            if other_doc_counts is None:
                other_doc_counts = counts[self.starts + self.lengths - 1]
            context_counts = np.roll(counts, 1, 0)
            prior_weight = prior
            context_counts[self.starts] = other_doc_counts
        return -np.log2(probs)


def score_cross_entropy_difference(
    docs: DataFrame,
    order: int = 2,
    prior: float = 1000.0,
    min_word_share: float = 0.0,
    fan_in: int = FAN_IN,
    broadcast_share: float = BROADCAST_SHARE,
) -> DataFrame:
    """Score each ``text`` by how much better a model of the ``is_target`` rows predicts it than a model of all rows.

    Returns one row per input row with ``doc_id``, ``is_target``, ``n_words``, ``target_loss``, ``background_loss`` and
    ``score``. Losses are in bits, averaged over the words and the end-of-document token. The score is the target loss
    minus the background loss, so lower means more similar to the target. Words outside :func:`shared_vocabulary` map
    to a single unknown token, and all n-grams up to ``order`` are counted exactly over all rows. Unigrams use add-one
    smoothing, and each higher order uses the next lower order as a Dirichlet prior of weight ``prior``. A document's
    own counts are excluded when it is scored, so target documents have no advantage.

    Unless ``min_word_share`` is set, the vocabulary has no size limit and contains every word that occurs at least
    twice in the target. ``broadcast_share`` does not affect scores; it only controls which words get their token ids
    from a broadcast rather than a join.

    A text that is null or has no words gets null losses and a null score. A null ``is_target`` is treated as false,
    and every score is 0 if there are no target rows. Duplicate rows and rows with a null ``doc_id`` are counted and
    scored like any others. Empty input returns no rows.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be from 1 to {_MAX_ORDER}")
    texts = docs.select(
        col("doc_id").cast("long"),
        sanitize_text(),
        expr("is_target IS TRUE AS is_target"),
    )
    vocabulary = shared_vocabulary(
        texts.filter("is_target"), min_word_share, broadcast_share
    )
    head = docs.sparkSession.sparkContext.broadcast(vocabulary.head)
    num_token_types = vocabulary.size + _FIRST_WORD - 1
    encoded = texts.mapInArrow(partial(_encode_blocks, head), _BLOCK_SCHEMA)
    blocks = materialize(
        encoded.withColumn("owner", monotonically_increasing_id()), "token-blocks"
    )
    num_blocks, *sizes = blocks.agg(
        count("*"), F.sum("target_tokens"), F.sum("all_tokens")
    ).first()
    blocks = _look_up_rare_words(blocks, vocabulary.tail)
    read_block = partial(
        _NgramBlock,
        first_rare=_FIRST_WORD + len(vocabulary.head),
        token_bits=vocabulary.token_bits,
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield to_record_batch(
                    [read_block(row).tally(order).as_row(row["owner"])]
                )

    def score_block(block_rows: pa.Table, totals: pa.Table) -> pa.Table:
        [row] = block_rows.to_pylist()
        block = read_block(row)
        target_loss, background_loss = block.token_losses(
            merge_counts(totals), np.array(sizes), num_token_types, order, prior
        ).T
        token_metrics = {
            "target_loss": target_loss,
            "background_loss": background_loss,
            "score": target_loss - background_loss,
        }
        doc_means = {
            name: pa.array(
                np.add.reduceat(values, block.starts) / block.lengths,
                mask=block.lengths == 1,
            )
            for name, values in token_metrics.items()
        }
        doc_ids = pa.array(row["doc_ids"], pa.int64())
        return pa.table(
            {
                "doc_id": doc_ids,
                "is_target": row["is_target"],
                "n_words": block.lengths - 1,
                **doc_means,
            }
        )

    totals = compute_global_counts(
        blocks.mapInArrow(count_ngrams, PARTIAL_COUNTS_SCHEMA), num_blocks, fan_in
    )
    return (
        blocks.groupBy("owner")
        .cogroup(totals.groupBy("owner"))
        .applyInArrow(score_block, _SCORE_SCHEMA)
    )
