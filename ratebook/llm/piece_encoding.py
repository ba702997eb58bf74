"""SentencePiece encoding with a lookup table of distinct chunks, and decoding.

Pieces never cross a word boundary, so a word has the same token ids in any context. The corpus is deduplicated into
distinct chunks, each chunk is tokenized once, and the ids are joined back to every occurrence.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from ratebook.llm.batches import to_string_list, slice_batches, gather_and_concat
from ratebook.llm.corpus import sanitize_text
from ratebook.llm.piece_model import (
    SPACE_MARKER,
    load_model,
    split_marked_chunks,
    read_model,
)
from ratebook.workspace import materialize

TABLE_BYTES = 64 * 2**20
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Upper bound on lookup row size: two offsets, the chunk, and one id per byte after substituting the space marker.
_ROW_BYTES_SQL = f"8 + 5 * OCTET_LENGTH(REPLACE(chunk, ' ', '{SPACE_MARKER}'))"


def _encode_chunks(model: SentencePieceProcessor, chunks: pa.Array) -> pa.ListArray:
    # The model restores the stripped leading space, except for a single-space chunk, which becomes empty input.
    space_ids = [model.piece_to_id(SPACE_MARKER)]
    encoded = model.encode(
        [chunk[1:] for chunk in to_string_list(chunks)], num_threads=1
    )
    return pa.array([ids or space_ids for ids in encoded], _TOKEN_IDS_TYPE)


def _decode(model: SentencePieceProcessor, encoded: pa.ListArray) -> pa.Array:
    id_lists = (
        ids.values.drop_null().to_numpy().tolist() if ids.is_valid else None
        for ids in encoded
    )
    return pa.array(
        [None if ids is None else model.decode(ids) or "" for ids in id_lists],
        pa.string(),
    )


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        chunks, _ = split_marked_chunks(batch["text"])
        yield pa.record_batch(
            {"chunk": chunks.dictionary, "uses": np.bincount(chunks.indices)}
        )


def build_chunk_lookup(
    docs: DataFrame, model_path: str, table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """Build a ``chunk`` to ``ids`` lookup table of the most frequent repeated chunks that fit in ``table_bytes``."""
    model_broadcast = docs.sparkSession.sparkContext.broadcast(read_model(model_path))
    partial_counts_df = docs.select(sanitize_text()).mapInArrow(
        _count_chunks, "chunk string, uses long"
    )
    recurring_df = (
        partial_counts_df.groupBy("chunk")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
    )
    recurring_df = materialize(
        recurring_df.selectExpr("chunk", "INT(8 * LOG2(uses)) AS tier"),
        "recurring-chunks",
    )

    tier_sizes = recurring_df.groupBy("tier").agg(F.sum(expr(_ROW_BYTES_SQL))).collect()
    selected_tiers = [
        tier
        for tier, _ in tier_sizes
        if sum(size for other_tier, size in tier_sizes if other_tier >= tier)
        <= table_bytes
    ]

    def encode_chunk_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = load_model(model_broadcast.value)
        for batch in batches:
            yield pa.record_batch(
                {"chunk": batch["chunk"], "ids": _encode_chunks(model, batch["chunk"])}
            )

    return recurring_df.filter(col("tier").isin(selected_tiers)).mapInArrow(
        encode_chunk_batches, "chunk string, ids array<int>"
    )


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    table_bytes: int = TABLE_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` that SentencePiece produces for each full ``text``, without BOS or EOS.

    The table from :func:`build_chunk_lookup` is broadcast to avoid shuffling texts. Chunks missing from it, because
    they occur only once or the table is full, are tokenized once per batch slice. The ids do not depend on the table.
    ``round_trip`` adds a ``decoded`` text column, avoiding the second Python worker that :func:`decode_pieces` needs.

    Null or empty texts produce no ids. Rows with a null or duplicate ``doc_id`` are encoded normally, and empty
    input returns no rows.
    """
    sc = docs.sparkSession.sparkContext
    model_broadcast = sc.broadcast(read_model(model_path))
    lookup_broadcast = sc.broadcast(
        build_chunk_lookup(docs, model_path, table_bytes).toArrow().combine_chunks()
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_broadcast.value)
        lookup_chunks = lookup_broadcast.value["chunk"].combine_chunks()
        lookup_ids = (
            lookup_broadcast.value["ids"].combine_chunks().cast(_TOKEN_IDS_TYPE)
        )
        for batch in slice_batches(batches):
            chunks, offsets = split_marked_chunks(batch["text"])
            dict_indices = pc.index_in(lookup_chunks, chunks.dictionary)
            hit_indices = dict_indices.drop_null().to_numpy()
            miss_indices = np.delete(np.arange(len(chunks.dictionary)), hit_indices)
            id_arrays = [
                lookup_ids.filter(dict_indices.is_valid()),
                _encode_chunks(model, chunks.dictionary.take(miss_indices)),
            ]
            chunk_ids = pa.concat_arrays(id_arrays).take(
                np.argsort(np.concatenate([hit_indices, miss_indices]))
            )
            output_batch = batch.select(["doc_id"]).append_column(
                "ids", gather_and_concat(chunk_ids, chunks.indices, offsets)
            )
            yield (
                output_batch.append_column(
                    "decoded", _decode(model, output_batch["ids"])
                )
                if round_trip
                else output_batch
            )

    schema = "doc_id long, ids array<int>" + (", decoded string" if round_trip else "")
    return docs.select(col("doc_id").cast("long"), sanitize_text()).mapInArrow(
        encode_batches, schema
    )


def decode_pieces(
    encoded_df: DataFrame, model_path: str, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids``, returning the ``carry`` columns and the decoded ``text``.

    An empty array decodes to an empty string and a null array to null. Null elements within an array are skipped.
    """
    model_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        read_model(model_path)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_broadcast.value)
        for batch in batches:
            yield pa.record_batch(
                {"carried": batch["carried"], "text": _decode(model, batch["ids"])}
            )

    input_df = encoded_df.select(struct(*carry).alias("carried"), "ids")
    schema = StructType([input_df.schema["carried"], StructField("text", StringType())])
    return input_df.mapInArrow(decode_batches, schema).select("carried.*", "text")
