"""Removal of repeated passages: every byte that an earlier document already has.

A passage is a string of ``length`` bytes.  In suffix order, the text that an
earlier document shares most of with a suffix stands at the previous or next
position with a smaller document.  The longer of both common prefixes is the
longest previous factor, and where it reaches ``length`` the passage is a later
copy.  Three steps keep that order small and spread out:

1. Each window of ``length`` bytes is keyed by the least hash among the seed
   strings in it.  Neighbouring windows mostly share a key, and equal windows
   always do.  Only the keys are exchanged, to learn which of them occur in
   more than one document.
2. The stretches behind such keys are sent to the bucket of their key, where
   they are put in suffix order and matched with earlier documents.
3. The matched windows return to their documents, which are cut.

Copies met within one batch are settled there, so a passage that very many
documents share enters an exchange once per batch only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED_BYTES = 24
#: Bytes of text handled at once by array operations, and keys or stretch bytes gathered before they are sent.
SLICE_BYTES, GATHERED_KEYS, GATHERED_BYTES = 1 << 20, 1 << 20, 24 << 20
#: Text bytes for each bucket of the exchanges.
BUCKET_BYTES = 2 << 20
#: Windows put in order at once.
ORDERED_WINDOWS = 200_000
#: In place of a document that waits for no answer.
NOBODY = np.iinfo(np.int64).min


def _mix(h: np.ndarray) -> np.ndarray:
    h = h ^ (h >> np.uint64(29))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


def window_keys(data: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` bytes, the least hash of the seed strings in it."""
    seed = min(SEED_BYTES, length)
    if len(data) < length:
        return np.empty(0, np.uint64)
    # Polynomial hashes of 1, 2, 4, ... bytes; the binary digits of the seed length say which to join.
    part, size, total, done = data.astype(np.uint64) + np.uint64(1), 1, None, 0
    base = 0x9E3779B97F4A7C15
    while True:
        if seed & size:
            if total is None:
                total, done = part, size
            else:
                power = np.uint64(pow(base, size, 1 << 64))
                n = len(data) - done - size + 1
                total = total[:n] * power + part[done : done + n]
                done += size
        if size * 2 > seed:
            break
        part = part[:-size] * np.uint64(pow(base, size, 1 << 64)) + part[size:]
        size *= 2
    least, width, span = _mix(total), length - seed + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = width - span
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal neighbours."""
    if not len(keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return np.concatenate(([0], cuts)), np.concatenate((cuts, [len(keys)]))


def _document_runs(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the runs of windows in one document, and the first window and the end of each run."""
    found = []
    for at in range(0, max(1, len(text) - length + 1), SLICE_BYTES):
        keys = window_keys(text[at : at + SLICE_BYTES + length - 1], length)
        first, end = runs(keys)
        found.append((keys[first], first + at, end + at))
    return tuple(np.concatenate(x) for x in zip(*found))


def _texts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The bytes of each text, without copying; null counts as empty."""
    column = batch.column(1)
    if not len(column):
        return
    if column.type != pa.large_binary():
        column = column.cast(pa.binary()).cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held else np.empty(0, np.uint8)
    for valid, start, end in zip(column.is_valid().to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
        yield data[start:end] if valid else data[:0]


def _packed_runs(batch: pa.RecordBatch, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(row, text, keys, first windows, ends) of each document; short documents share one pass of array operations."""
    rows, texts, size = [], [], 0
    gap = np.zeros(length, np.uint8)

    def flush():
        joined = np.concatenate([x for text in texts for x in (text, gap)])
        keys = window_keys(joined, length)
        at = 0
        for row, text in zip(rows, texts):
            own = keys[at : at + max(0, len(text) - length + 1)]
            first, end = runs(own)
            yield row, text, own[first], first, end
            at += len(text) + length

    for row, text in enumerate(_texts(batch)):
        if len(text) > SLICE_BYTES:
            yield row, text, *_document_runs(text, length)
            continue
        rows.append(row)
        texts.append(text)
        size += len(text)
        if size >= SLICE_BYTES:
            yield from flush()
            rows, texts, size = [], [], 0
    if rows:
        yield from flush()


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Least hashes crowd at the low end, so they are mixed again."""
    return ((_mix(keys + np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64)


def _groups(order: np.ndarray) -> Iterator[tuple[int, int]]:
    first, end = runs(order)
    yield from zip(first.tolist(), end.tolist())


def squeeze(*arrays: np.ndarray) -> bytes:
    """Arrays of whole numbers, or bytes, compressed one after the other."""
    raw = b"".join(a.tobytes() for a in arrays)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def expand(cell: bytes) -> bytes:
    return pa.decompress(cell[8:], int.from_bytes(cell[:8], "little"), "zstd", asbytes=True)


def _steps(ids: np.ndarray) -> np.ndarray:
    """Differences of sorted ids, which compress well; the running sum restores them."""
    return np.diff(ids, prepend=np.int64(0))


def short(keys: np.ndarray) -> np.ndarray:
    """The half of a key that is exchanged; within a bucket of bounded size it tells keys apart, and a chance match only costs a comparison."""
    return keys.astype(np.uint32)


KEY_SCHEMA = "bucket long, settled boolean, doc binary, key binary"


def _key_batch(bucket, settled, doc, key) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket, pa.int64()), pa.array(settled, pa.bool_()), pa.array(doc, pa.binary()), pa.array(key, pa.binary())],
        ["bucket", "settled", "doc", "key"])


def _offer_keys(length: int, buckets: int):
    """Per bucket, the distinct keys of a batch with one document each; keys that several documents of the batch share also go back to all of these as settled."""
    def flush(docs, keys):
        doc, key = np.concatenate(docs), np.concatenate(keys)
        order = np.lexsort((doc, key))
        doc, key = doc[order], key[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
        doc, key = doc[new], key[new]
        first, end = runs(key)
        shared = end - first > 1
        # A shared key is offered for NOBODY: other batches need to know of it, but nobody waits for an answer.
        only, owner = key[first], np.where(shared, NOBODY, doc[first])
        bucket = _bucket(only, buckets)
        order = np.lexsort((owner, bucket))
        bucket, only, owner = bucket[order], short(only[order]), owner[order]
        parts = [(int(bucket[a]), False, squeeze(_steps(owner[a:b])), only[a:b].tobytes()) for a, b in _groups(bucket)]
        if shared.any():
            known = np.repeat(shared, end - first)
            doc, key = doc[known], key[known]
            order = np.argsort(doc, kind="stable")
            doc, key = doc[order], short(key[order])
            parts += [(int(doc[a]) % buckets, True, doc[a : a + 1].tobytes(), key[a:b].tobytes()) for a, b in _groups(doc)]
        return _key_batch(*zip(*parts))

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, keys, held = [], [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, _, key, _, _ in _packed_runs(batch, length):
                if len(key):
                    docs.append(np.full(len(key), ids[row], np.int64))
                    keys.append(key)
                    held += len(key)
                if held >= GATHERED_KEYS:
                    yield flush(docs, keys)
                    docs, keys, held = [], [], 0
        if held:
            yield flush(docs, keys)

    return offer


def _answer_keys(table: pa.Table) -> pa.Table:
    """The keys that more than one document has, one row for each of them and each document waiting for an answer."""
    settled = table.column("settled").to_numpy()
    doc_cells, key_cells = table.column("doc").to_pylist(), table.column("key").to_pylist()
    known = np.flatnonzero(settled)
    keys = [np.frombuffer(key_cells[i], np.uint32) for i in known]
    docs = [np.repeat(np.frombuffer(doc_cells[i], np.int64), len(k)) for i, k in zip(known, keys)]
    asked = np.flatnonzero(~settled)
    if len(asked):
        doc = np.concatenate([np.cumsum(np.frombuffer(expand(doc_cells[i]), np.int64)) for i in asked])
        key = np.frombuffer(b"".join(key_cells[i] for i in asked), np.uint32)
        order = np.argsort(key, kind="stable")
        doc, key = doc[order], key[order]
        first, end = runs(key)
        common = np.repeat(end - first > 1, end - first) & (doc != NOBODY)
        docs.append(doc[common])
        keys.append(key[common])
    return pa.table({"doc_id": np.concatenate(docs), "key": np.concatenate(keys).view(np.int32)})


STRETCH_SCHEMA = "bucket long, settled boolean, doc binary, start binary, size binary, data binary"


def _offer_stretches(length: int, buckets: int):
    """The text behind shared keys, per bucket; of equal stretches in a batch only that of the smallest document, the others being settled."""
    names = ["bucket", "settled", "doc", "start", "size", "data"]
    types = [pa.int64(), pa.bool_(), *[pa.binary()] * 4]

    def flush(first: dict[bytes, tuple[int, int, int]], again: list[tuple[bytes, tuple[int, int, int]]], settled):
        parts = []
        if first:
            data = [*first, *(stretch for stretch, _ in again)]
            doc, start, bucket = np.array([*first.values(), *(x for _, x in again)], np.int64).T
            order = np.lexsort((start, doc, bucket))
            size = np.array(list(map(len, data)), np.int64)
            for a, b in _groups(bucket[order]):
                own = order[a:b]
                text = np.frombuffer(b"".join(data[i] for i in own), np.uint8)
                parts.append((int(bucket[own[0]]), False, squeeze(_steps(doc[own])), squeeze(start[own]), squeeze(size[own]), squeeze(text)))
        if settled:
            found = np.array(settled, np.int64)
            found = found[np.lexsort((found[:, 1], found[:, 0]))]
            for a, b in _groups(found[:, 0]):
                parts.append((int(found[a, 0]) % buckets, True, found[a : a + 1, 0].tobytes(), found[a:b, 1].tobytes(),
                              found[a:b, 2].tobytes(), b""))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parts), types)], names)

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, again, settled, held = {}, [], [], 0
        for batch in batches:
            answers, ends = batch.column(2).values.to_numpy().view(np.uint32), batch.column(2).offsets.to_pylist()
            ids = batch.column(0).to_pylist()
            for row, text, key, start, end in _packed_runs(batch, length):
                shared = np.isin(short(key), answers[ends[row] : ends[row + 1]])
                doc = ids[row]
                whole = text.tobytes()
                where = _bucket(key[shared], buckets).tolist()
                for b, s, e in zip(where, start[shared].tolist(), end[shared].tolist()):
                    stretch = whole[s : e + length - 1]
                    known = first.get(stretch)
                    if known is None:
                        first[stretch] = (doc, s, b)
                        held += len(stretch) + 200
                    elif known[0] < doc:
                        settled.append((doc, s, e - s))
                    elif known[0] > doc:
                        settled.append((known[0], known[1], e - s))
                        first[stretch] = (doc, s, b)
                    else:
                        again.append((stretch, (doc, s, b)))
                        held += len(stretch) + 200
                if held + 100 * len(settled) >= GATHERED_BYTES:
                    yield flush(first, again, settled)
                    first, again, settled, held = {}, [], [], 0
        if first:
            yield flush(first, again, settled)

    return offer


def earlier_copies(data: np.ndarray, starts: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """Whether the passage at each start also occurs in a smaller document.

    Passages are dealt into parts by their first bytes, which bounds memory;
    equal ones stay together.
    """
    parts = len(starts) // ORDERED_WINDOWS + 1
    if parts == 1:
        return previous_factors(data, starts, docs, length, length) == length
    head = np.zeros(len(starts), np.uint64)
    for k in range(min(8, length)):
        head = (head << np.uint64(8)) | data[starts + k]
    part = _bucket(head, parts)
    copied = np.empty(len(starts), bool)
    for k in range(parts):
        own = np.flatnonzero(part == k)
        if len(own):
            copied[own] = previous_factors(data, starts[own], docs[own], length, length) == length
    return copied


def previous_factors(data: np.ndarray, starts: np.ndarray, docs: np.ndarray, length: int, least: int = 1) -> np.ndarray:
    """For each start, the most bytes (up to ``length``) that it has in common with a start of a smaller document.

    Factors of fewer than ``least`` bytes come out as 0, which saves looking for them.
    """
    window = np.lib.stride_tricks.sliding_window_view(data, length)[starts]
    # Big-endian words compare like the bytes they hold.
    words = np.zeros((len(starts), -(-length // 8) * 8), np.uint8)
    words[:, :length] = window
    words = words.view(">u8").astype(np.uint64)
    order = np.lexsort((docs, *(words[:, k] for k in range(words.shape[1] - 1, -1, -1))))
    doc, prefix = docs[order], _common_prefixes(words[order], length, least)
    found = _smaller_before(doc, np.append(0, prefix), least)
    if least < length:
        # Equal passages stand in the order of their documents, so the next smaller position only gives shorter factors.
        found = np.maximum(found, _smaller_before(doc[::-1], np.append(0, prefix[::-1]), least)[::-1])
    factors = np.empty(len(order), np.int64)
    factors[order] = found
    return factors


def _common_prefixes(ordered: np.ndarray, length: int, least: int) -> np.ndarray:
    """How many bytes each row of big-endian words has in common with the one before it; 0 if that may be below ``least``."""
    differs = ordered[1:] != ordered[:-1]
    apart = differs.any(axis=1)
    prefix = np.where(apart, 0, length)
    if least == length:
        return prefix
    at = np.flatnonzero(apart)
    word = differs[at].argmax(axis=1)
    rest = ordered[at + 1, word] ^ ordered[at, word]
    prefix[at] = word * 8 + sum((rest < np.uint64(1 << 8 * k)).astype(np.int64) for k in range(1, 8))
    return prefix


def _smaller_before(doc: np.ndarray, prefix: np.ndarray, least: int) -> np.ndarray:
    """The common prefix with the nearest position before that has a smaller document; 0 if below ``least``.

    ``prefix`` holds each position's common prefix with the one before it.
    Each position points at one before it, with only larger or equal documents
    between, and takes over that one's pointer until it meets a smaller document.
    """
    prefix = np.where(prefix >= least, prefix, 0)
    before = np.arange(-1, len(doc) - 1)
    seeking = np.flatnonzero(prefix)
    while len(seeking := seeking[doc[before[seeking]] >= doc[seeking]]):
        over = before[seeking]
        before[seeking], prefix[seeking] = before[over], np.minimum(prefix[seeking], prefix[over])
        seeking = seeking[prefix[seeking] > 0]
    return prefix


def _match_stretches(length: int):
    def match(table: pa.Table) -> pa.Table:
        settled = table.column("settled").to_numpy()
        cells = [table.column(c).to_pylist() for c in ("doc", "start", "size", "data")]
        out = [tuple(c[i] for c in cells[:3]) for i in np.flatnonzero(settled)]
        asked = np.flatnonzero(~settled)
        if len(asked):
            doc = np.concatenate([np.cumsum(np.frombuffer(expand(cells[0][i]), np.int64)) for i in asked])
            start, size = (np.frombuffer(b"".join(expand(c[i]) for i in asked), np.int64) for c in cells[1:3])
            data = np.frombuffer(b"".join(expand(cells[3][i]) for i in asked), np.uint8)
            begin = np.cumsum(size) - size
            windows = size - length + 1
            at = np.repeat(begin - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
            who = np.repeat(np.arange(len(doc)), windows)
            copied = earlier_copies(data, at, doc[who], length)
            who, place = who[copied], (at - begin[who] + start[who])[copied]
            order = np.lexsort((place, doc[who]))
            owner, place = doc[who][order], place[order]
            step = np.ones(len(place), bool)
            step[1:] = (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)
            first = np.flatnonzero(step)
            count = np.diff(np.append(first, len(place)))
            owner, place = owner[first], place[first]
            out += [(owner[a : a + 1].tobytes(), place[a:b].tobytes(), count[a:b].tobytes()) for a, b in _groups(owner)]
        ids = np.frombuffer(b"".join(x[0] for x in out), np.int64)
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "starts": pa.array([x[1] for x in out], pa.binary()),
                         "counts": pa.array([x[2] for x in out], pa.binary())})

    return match


def cut(text: bytes, starts: np.ndarray, counts: np.ndarray, length: int) -> tuple[list[bytes], int, int]:
    """The kept pieces, the number of removed bytes and of removed runs, given runs of copied windows."""
    order = np.argsort(starts, kind="stable")
    kept, done, removed, spans = [], 0, 0, 0
    last = -1
    for start, end in zip(starts[order].tolist(), (starts + counts + length - 1)[order].tolist()):
        if start > last:
            kept.append(text[done:start])
            spans += 1
            removed += end - start
        elif end > last:
            removed += end - last
        last = done = max(last, end)
    kept.append(text[done:])
    return kept, removed, spans


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   with_text: bool = True) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that a document with a smaller id also has.

    Texts are taken whole, as UTF-8 bytes, and judged as they came in.
    Returns one row per input row: the id column, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept_sha256`` and, with
    ``with_text``, ``kept`` (the remaining bytes).  Null and short texts keep
    all they have.  Rows that repeat an id and its text are one document and
    come out alike; an id with several texts loses from each of them what it
    loses from any.  Rows with a null id are kept whole and shorten nobody.
    """
    # A column that already has the right name and type stays as it is: with an alias, the exchanges below would not be seen as one.
    named = id_col == "doc_id" and dict(docs.dtypes)["doc_id"] == "bigint"
    ids = F.col("doc_id") if named else F.col(id_col).cast("long").alias("doc_id")
    source = docs.select(ids, F.col(text_col).cast("binary").alias("text"))
    total = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // BUCKET_BYTES + 1
    # All three steps read this one exchange of the texts; rows without an id take no part in it.
    dealt = source.filter("doc_id is not null").repartition("doc_id")
    keys = (
        dealt.mapInArrow(_offer_keys(length, buckets), KEY_SCHEMA)
        .groupBy("bucket").applyInArrow(_answer_keys, "doc_id long, key int")
        .groupBy("doc_id").agg(F.collect_list("key").alias("keys"))
    )
    matched = (
        dealt.join(keys, "doc_id")
        .mapInArrow(_offer_stretches(length, buckets), STRETCH_SCHEMA)
        .groupBy("bucket").applyInArrow(_match_stretches(length), "doc_id long, starts binary, counts binary")
        .groupBy("doc_id").agg(F.collect_list("starts").alias("starts"), F.collect_list("counts").alias("counts"))
    )

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows, texts = [], []
                for text, starts, counts in zip(_texts(part), part.column(2).to_pylist(), part.column(3).to_pylist()):
                    text = text.tobytes()
                    kept, removed, spans = cut(text, np.frombuffer(b"".join(starts or ()), np.int64),
                                               np.frombuffer(b"".join(counts or ()), np.int64), length)
                    rest = b"".join(kept)
                    rows.append((len(text), removed, spans, hashlib.sha256(rest).hexdigest()))
                    texts.append(rest)
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))]
                names = [id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256"]
                if with_text:
                    columns.append(pa.array(texts, pa.binary()))
                    names.append("kept")
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names)

    unnamed = source.filter("doc_id is null").select("*", F.lit(None).cast("array<binary>"), F.lit(None).cast("array<binary>"))
    return dealt.join(matched, "doc_id", "left").union(unnamed).mapInArrow(
        finish, f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text)
