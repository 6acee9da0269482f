"""Pack tokenized documents into windows of several context sizes.

Each document is routed to the smallest context size that holds it; longer ones
are first cut into full windows of the largest size. Each size is packed by
itself, longest pieces first; what is left open in a window is filled from the
pieces of the shorter sizes, cutting the last one. So every window is full, and
only the last tokens of a partition may need padding. Each Spark partition packs
its own rows, without a shuffle.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END_ID = 1  # closes every document
# Context sizes; full windows of these sizes need no padding.
CONTEXT_SIZES = (2048, 1024, 512, 256, 128)
# A step takes this many rows of the largest context size, or shorter windows filling as many.
ROWS_PER_STEP = 256
# Pieces wait until this many tokens are at hand, so that long and short ones can be matched.
HELD_TOKENS = 1 << 20

# The vocabulary's rule for splitting text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TEXT = "<|endoftext|>"
# The splitting rule recurses over white space; a run of about a million characters exhausts its stack.
LONGEST_BLANK = 100_000
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, context_size int, step_group long")


@lru_cache(maxsize=2)
def load_tokenizer(folder: str):
    """A function from text to ids of the 50k byte-level vocabulary.

    Ids are those of the vocabulary's ``tokenizers`` file. Texts are encoded from
    the same vocabulary's rank file, which gives equal ids several times faster;
    texts that spell out the special token or hold very long white space go
    through the ``tokenizers`` file.
    """
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))

    def blank(text: str) -> int:
        return max(map(len, re.findall(r"\s+", text)), default=0) if len(text) > LONGEST_BLANK else 0

    def encode(text: str) -> np.ndarray:
        slow = SPECIAL_TEXT in text or blank(text) > LONGEST_BLANK
        ids = full.encode(text, add_special_tokens=False).ids if slow else fast.encode_ordinary(text)
        return np.array([*ids, END_ID], dtype="<u4")

    return encode


@dataclass
class Packer:
    """Packs the pieces of one partition; a piece is (length, doc_id, start, doc_tokens, ids)."""

    sizes: tuple[int, ...]
    first_id: int
    waiting: dict[int, list] = field(default_factory=dict)
    held: int = 0
    sequences: int = 0
    open_rows: dict[int, tuple[int, int]] = field(default_factory=dict)
    rows: int = 0
    out: list[tuple] = field(default_factory=list)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        largest, total = self.sizes[0], len(ids)
        for start in range(0, total, largest):
            part = (min(largest, total - start), doc_id, start, total, ids[start:start + largest])
            if part[0] == largest:
                self.emit(largest, [part])
            else:
                self.put(part)

    def put(self, part: tuple) -> None:
        """Route a piece to the smallest context size that holds it, kept in order of length."""
        size = min(s for s in self.sizes if s >= part[0])
        insort(self.waiting.setdefault(size, []), part, key=lambda p: p[0])
        self.held += part[0]

    def take(self, room: int) -> tuple | None:
        """The longest waiting piece of at most ``room`` tokens, or else the front of a longer one."""
        longer = None
        for size in self.sizes:
            pieces = self.waiting.get(size)
            if not pieces:
                continue
            if pieces[0][0] > room:
                longer = pieces
                continue
            part = pieces.pop(bisect_right(pieces, room, key=lambda p: p[0]) - 1)
            self.held -= part[0]
            return part
        if longer is None:
            return None
        length, doc_id, start, total, ids = longer.pop(0)
        self.held -= length
        self.put((length - room, doc_id, start + room, total, ids[room:]))
        return room, doc_id, start, total, ids[:room]

    def pack(self, least_held: int) -> None:
        """Fill windows, each size's own pieces first, until ``least_held`` tokens or fewer wait."""
        for size in self.sizes:
            while self.held > least_held and self.held >= size and (self.waiting.get(size) or least_held == 0):
                parts, room = [], size
                while room:
                    part = self.take(room)
                    parts.append(part)
                    room -= part[0]
                self.emit(size, parts)

    def finish(self) -> None:
        self.pack(0)
        rest = []
        while part := self.take(self.sizes[-1]):
            rest.append(part)
        if rest:
            self.emit(self.sizes[0], rest)

    def emit(self, size: int, parts: list[tuple]) -> None:
        # Windows of one size fill a row of the largest size together, so all steps hold equally many tokens.
        row, filled = self.open_rows.pop(size, (self.rows, 0))
        if not filled:
            self.rows += 1
        if filled + size < self.sizes[0]:
            self.open_rows[size] = row, filled + size
        offset = 0
        for length, doc_id, start, total, ids in parts:
            self.out.append((doc_id, start, length, zlib.crc32(ids.tobytes()), total, self.first_id + self.sequences,
                             offset, size, (self.first_id + row) // ROWS_PER_STEP))
            offset += length
        self.sequences += 1


def pack_documents(docs: DataFrame, tokenizer_folder: str, id_col: str = "doc_id", text_col: str = "text",
                   context_sizes: tuple[int, ...] = CONTEXT_SIZES) -> DataFrame:
    """One row per piece of a document: where it starts and how long it is, and its sequence and offset there.

    Null text counts as empty and gives the end id alone. Repeated rows are
    packed each. Sequences are numbered within their partition; a partition read
    again gives the same pieces. ``context_size`` is the window's size; windows
    of one ``step_group`` hold equally many tokens, save each partition's last.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(tokenizer_folder)
        packer = Packer(context_sizes, TaskContext.get().partitionId() << 40)
        names = [c.split()[0] for c in PIECES.split(", ")]

        def drained() -> pa.RecordBatch:
            columns = list(zip(*packer.out)) or [[]] * len(names)
            packer.out = []
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if n == "context_size" else pa.int64()) for n, c in zip(names, columns)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, encode(text.as_py() or ""))
                if packer.held > 2 * HELD_TOKENS:
                    packer.pack(HELD_TOKENS)
                if len(packer.out) > 20_000:
                    yield drained()
        packer.finish()
        yield drained()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pack, PIECES)
