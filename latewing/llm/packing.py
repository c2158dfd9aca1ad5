"""Packing tokenised documents into training sequences of a fixed length.

Documents are cut only where they are longer than a sequence. The pieces are
packed by best fit: each goes to the open sequence that it fills most
tightly. A fixed number of sequences is open at a time; when another one is
needed, the fullest is closed. Memory is therefore the same for any input.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latewing.llm.lineage import cut

# The byte-level vocabulary's split pattern: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White-space characters in a row that the fast encoding is spared.
LONG_SPACE = 1000
# Pieces that one task packs; enough that the sequences still open at its end don't count.
PIECES_PER_TASK = 100_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenBins:
    """Sequences that still take pieces, found by free space.

    Bit ``f`` of ``spaces`` is set when a sequence with ``f`` free places is
    open, so the tightest fit for a length is the lowest set bit from there.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.spaces, self.open, self.by_space = 0, 0, {}
        self.made = 0

    def _take(self, space: int) -> int:
        stack = self.by_space[space]
        bin_id = stack.pop()
        if not stack:
            self.spaces ^= 1 << space
        self.open -= 1
        return bin_id

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that gets a piece of ``length`` tokens, and the offset there."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            bin_id = self._take(space)
        else:
            space, bin_id = self.capacity, self.made
            self.made += 1
        left = space - length
        if left:
            if self.open == self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)  # the fullest closes
            self.by_space.setdefault(left, []).append(bin_id)
            self.spaces |= 1 << left
            self.open += 1
        return bin_id, self.capacity - space


def load_encoding(ranks_path: str):
    """A byte-level BPE encoding from a file of base64 tokens and ranks."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def load_encoder(ranks_path: str) -> Callable[[str], list[int]]:
    """The function from a text to its token ids, without special tokens added.

    The tokenizer's own file lies beside the ranks, with the ending ``.json``.
    It takes the texts that the faster encoding can't: those with long runs of
    white space, on which that gives up, and those that spell out a special
    token.
    """
    from tokenizers import Tokenizer

    encoding = load_encoding(ranks_path)
    tokenizer = Tokenizer.from_file(os.path.splitext(ranks_path)[0] + ".json")
    special = [re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
    slow = re.compile("|".join([rf"\s{{{LONG_SPACE}}}", *special]))

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids if slow.search(text) else encoding.encode_ordinary(text)

    return encode


def token_pieces(
    docs: DataFrame, ranks_path: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document's tokens and an end token, cut into pieces of at most ``capacity`` tokens.

    Only the first piece of a cut document is shorter. Returns ``doc_id,
    piece, start, length, ids_crc32``; the checksum is that of the ids as
    little-endian 32-bit numbers. ``ranks_path`` and the tokenizer's file
    beside it must be readable on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(ranks_path)
        for batch in batches:
            out = [[], [], [], [], []]
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = encode(text.as_py() or "")
                ids.append(end_id)
                raw = memoryview(np.array(ids, "<u4").tobytes())
                end = len(ids) % capacity or capacity
                start = piece = 0
                while start < len(ids):
                    row = (doc_id.as_py(), piece, start, end - start, zlib.crc32(raw[4 * start : 4 * end]))
                    for column, value in zip(out, row):
                        column.append(value)
                    start, end, piece = end, end + capacity, piece + 1
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], names)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, PIECE_SCHEMA)


def best_fit(pieces: DataFrame, capacity: int = 2048, open_bins: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``length`` (1 to ``capacity``) is the only column needed.

    Tasks pack their rows independently; a sequence's number holds the task's
    number in its upper bits.
    """
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        bins, task = OpenBins(capacity, open_bins), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            sequence = pa.array([task + b for b, _ in placed], pa.int64())
            offset = pa.array([o for _, o in placed], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, sequence, offset], [*batch.schema.names, "sequence_id", "offset"])

    return pieces.mapInArrow(run, schema)


def pack_documents(
    docs: DataFrame,
    ranks_path: str,
    capacity: int = 2048,
    open_bins: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens, gapless from offset 0.

    A null text is an empty one and takes just its end token. Repeated rows
    are packed once each, a null id stays null, and an empty table gives no
    rows.
    """
    pieces = cut(token_pieces(docs, ranks_path, capacity, id_col=id_col, text_col=text_col))
    tasks = max(1, round(pieces.count() / PIECES_PER_TASK))
    spread = pieces.repartition(tasks, F.xxhash64("doc_id", "piece", "ids_crc32"))
    return best_fit(spread, capacity, open_bins)
