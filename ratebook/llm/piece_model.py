"""Load SentencePiece models whose pieces never cross word boundaries, and pre-tokenize text for them."""

from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from ratebook.llm.batches import lengths_to_offsets

# The character that SentencePiece substitutes for a space.
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_NORMALISATION_PROBE = " A  \N{LATIN SMALL LIGATURE FI}\t\n\N{NO-BREAK SPACE} "


def read_model(path: str) -> bytes:
    """Read the serialised model at ``path`` and validate that it supports chunk-by-chunk encoding.

    The token ids of any text must equal the concatenated ids of its chunks from :func:`split_marked_chunks`.
    """
    model_proto = Path(path).read_bytes()
    model = load_model(model_proto)
    if model.normalize(
        _NORMALISATION_PROBE
    ) != SPACE_MARKER + _NORMALISATION_PROBE.replace(" ", SPACE_MARKER):
        raise ValueError(
            f"{path} must put a space before a text and otherwise leave it as it is"
        )
    if any(
        SPACE_MARKER in model.id_to_piece(piece_id).lstrip(SPACE_MARKER)
        for piece_id in range(model.vocab_size())
    ):
        raise ValueError(f"{path} has pieces that reach across white space")
    return model_proto


def load_model(model_proto: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model_proto)


def split_marked_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split ``texts`` into chunks, and return the dictionary-encoded chunks and each text's offset into them.

    A chunk is a run of spaces plus everything up to the next space. To match SentencePiece, non-empty texts are
    prefixed with a space, and any space marker in the input is treated as a space.
    """
    marker = SPACE_MARKER.encode()
    prefixed = [
        text and b" " + text.replace(marker, b" ")
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    content = b"".join(prefixed)
    text_offsets = lengths_to_offsets([len(text) for text in prefixed])
    is_space = np.frombuffer(content, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(content)
    )
    return chunks.dictionary_encode(), np.searchsorted(chunk_offsets, text_offsets)
