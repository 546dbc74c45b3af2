"""Byte-level BPE encoding and decoding with a two-tier vocabulary lookup.

Most pre-tokens of a text are whole entries of the vocabulary.  A minimal
perfect hash finds those in one probe; only the others are merged pair by
pair, with a heap of candidate merges over linked byte ranges.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame

#: Splits a text into the pre-tokens that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: token bytes to rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PerfectHash:
    """A minimal perfect hash from token bytes to rank (hash and displace).

    Keys are spread over small buckets.  Each bucket, the largest first, gets
    the first seed that sends its keys to free slots; buckets of one key name
    their slot outright as a negative number.
    """

    def __init__(self, ranks: dict[bytes, int]):
        n = len(ranks)
        buckets: list[list[bytes]] = [[] for _ in range(n // 2 + 1)]
        for key in ranks:
            buckets[xxhash.xxh64_intdigest(key) % len(buckets)].append(key)
        self.seeds = [0] * len(buckets)
        self.keys: list[bytes | None] = [None] * n
        order = sorted(range(len(buckets)), key=lambda b: -len(buckets[b]))
        singles = [b for b in order if len(buckets[b]) == 1]
        for b in order:
            if len(buckets[b]) < 2:
                break
            seed = 1
            while True:
                slots = [xxhash.xxh64_intdigest(key, seed) % n for key in buckets[b]]
                if len(set(slots)) == len(slots) and all(self.keys[s] is None for s in slots):
                    break
                seed += 1
            self.seeds[b] = seed
            for slot, key in zip(slots, buckets[b]):
                self.keys[slot] = key
        free = (slot for slot, key in enumerate(self.keys) if key is None)
        for b, slot in zip(singles, list(free)):
            self.seeds[b] = -slot - 1
            self.keys[slot] = buckets[b][0]
        self.ranks = [ranks[key] for key in self.keys]

    def get(self, key: bytes) -> int | None:
        if not self.keys:
            return None
        seed = self.seeds[xxhash.xxh64_intdigest(key) % len(self.seeds)]
        slot = -seed - 1 if seed < 0 else xxhash.xxh64_intdigest(key, seed) % len(self.keys)
        return self.ranks[slot] if self.keys[slot] == key else None


def merge_bytes(piece: bytes, rank) -> list[int]:
    """Merge the bytes of one pre-token: always the lowest-ranked pair, the leftmost first.

    ``end[i]`` is where the part starting at ``i`` ends (0: merged away) and
    ``before[i]`` where the part left of it starts, so a merge relinks two
    neighbours and only adds the two new pairs to the heap.
    """
    n = len(piece)
    end = list(range(1, n + 1))
    before = list(range(-1, n))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
    heapify(heap)
    while heap:
        _, start, stop = heappop(heap)
        middle = end[start]
        if middle == 0 or middle >= n or end[middle] != stop:
            continue
        end[start], end[middle], before[stop] = stop, 0, start
        if stop < n and (r := rank(piece[start : end[stop]])) is not None:
            heappush(heap, (r, start, end[stop]))
        left = before[start]
        if left >= 0 and (r := rank(piece[left:stop])) is not None:
            heappush(heap, (r, left, stop))
    ids, start = [], 0
    while start < n:
        ids.append(rank(piece[start : end[start]]))
        start = end[start]
    return ids


class _Pieces(dict):
    """Pre-token to its ids as little-endian bytes, filled on first use."""

    LIMIT = 500_000

    def __init__(self, table: PerfectHash, ranks: dict[bytes, int]):
        super().__init__()
        self.table = table
        self.rank = ranks.get

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode("utf-8")
        whole = self.table.get(raw)
        ids = [whole] if whole is not None else merge_bytes(raw, self.rank)
        found = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < self.LIMIT and len(piece) < 64:
            self[piece] = found
        return found


class Codec:
    """Encodes texts to token ids and decodes ids to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.table = PerfectHash(ranks)
        self.ranks = ranks
        self.tokens = np.full(max(ranks.values(), default=-1) + 1, None, object)
        self.tokens[list(ranks.values())] = list(ranks)
        self.pattern = pattern
        self._pieces: _Pieces | None = None
        self._split = None

    def __getstate__(self):
        return self.__dict__ | {"_pieces": None, "_split": None}

    def encode(self, text: str) -> np.ndarray:
        if self._pieces is None:
            self._pieces, self._split = _Pieces(self.table, self.ranks), regex.compile(self.pattern)
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, self._split.findall(text))), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.tokens[ids].tolist())


def encode_table(docs: DataFrame, codec: Codec, id_col: str = "doc_id", text_col: str = "text",
                 with_ids: bool = True) -> DataFrame:
    """Encode every row's whole text and decode the ids again.

    Returns one row per input row: the id column, ``n_tokens``,
    ``ids_sha256`` (of the ids as little-endian unsigned 32-bit integers),
    ``decoded_sha256`` (of the decoded bytes) and, with ``with_ids``, the
    ``token_ids`` themselves.  A null text counts as empty and gives no
    tokens; repeated rows and null ids stay as they are; other columns are
    not read.
    """
    source = docs.select(id_col, text_col)
    kind = source.schema[0].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                counts, ids_sha, text_sha, lists = [], [], [], []
                for text in part.column(1).to_pylist():
                    ids = codec.encode(text or "")
                    counts.append(len(ids))
                    ids_sha.append(hashlib.sha256(ids.tobytes()).hexdigest())
                    text_sha.append(hashlib.sha256(codec.decode(ids)).hexdigest())
                    lists.append(ids.astype(np.int32))
                columns = {id_col: part.column(0), "n_tokens": pa.array(counts, pa.int64()),
                           "ids_sha256": pa.array(ids_sha, pa.string()), "decoded_sha256": pa.array(text_sha, pa.string())}
                if with_ids:
                    columns["token_ids"] = pa.array(lists, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    return source.mapInArrow(
        encode, f"`{id_col}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * with_ids)
