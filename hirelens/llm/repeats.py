"""Exact removal of passages that occur earlier in the corpus, by suffix arrays over shared neighbourhoods.

A suffix array of the whole corpus cannot be built in one place, and need not
be: two equal strings of ``LENGTH`` bytes contain the same least-hashed gram,
so suffixes only have to be sorted together with those that share this anchor.

1.  Every document is cut into runs of string starts with one anchor.  Runs
    with equal text are copies throughout: all but the earliest are marked.
2.  Where texts around one anchor differ, their suffixes go into an enhanced
    suffix array (order, common-prefix lengths, preceding bytes).  A stack scan
    yields its common-prefix intervals; an interval whose members are preceded
    by different bytes is a maximal repeat, given with all its occurrences.
3.  All occurrences but the earliest are cut from the documents.

No anchor gathers its texts in one task: where they already differ within a
batch they are dealt by text, and only one row goes to the anchor's own task.
An anchor with more than ``CROWD`` open runs, as a common passage has where its
neighbours differ everywhere, is split further: each of its strings is compared
under its own hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.session import ship_package
from hirelens.sources.sinks import stored

LENGTH, GRAM = 100, 24
SPAN = LENGTH - GRAM + 1  # grams in a string, and the most string starts in a run
BASE = 0x9E3779B97F4A7C15
#: Suffixes that one suffix array takes before the next anchors start another.
ARRAY_SIZE = 100_000
#: Open runs around one anchor that still share a suffix array.
CROWD = 20_000


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2**64."""
    return tuple(
        np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, b, np.uint64))]) for b in (BASE, pow(BASE, -1, 1 << 64))
    )


def _sums(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the hash of any part of ``raw`` follows, and the factors to shift it by."""
    n = len(raw) - 7
    up, down = _powers(1 << max(16, n.bit_length()))
    eights = np.ndarray((n,), "<u8", raw, strides=(1,))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(eights) * up[:n])]), down


def find_runs(raw: bytes) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one anchor.

    Gives first start, last start, anchor, hash of the run's text, and whether
    the anchor occurs in that text more than once, so that the run may repeat
    itself.
    """
    if len(raw) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, bool))
    sums, down = _sums(np.frombuffer(raw, np.uint8))
    grams = low = _mix((sums[GRAM - 7 :] - sums[: -(GRAM - 7)]) * down[: len(raw) - GRAM + 1])
    width = 1
    while 2 * width <= SPAN:  # sliding minimum over SPAN grams, by doubling
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[: len(low) - (SPAN - width)], low[SPAN - width :])
    first = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1])
    sizes = np.diff(np.append(first, len(low)))
    pieces = -(-sizes // SPAN)  # periodic text repeats its anchor for longer than SPAN
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(first, pieces) + SPAN * nth
    last = np.minimum(start + SPAN, np.repeat(first + sizes, pieces)) - 1
    text = _mix((sums[last + LENGTH - 7] - sums[start]) * down[start] + (last - start).astype(np.uint64))
    anchor, steps = low[start], np.arange(SPAN)
    leftmost = start + (grams[start[:, None] + steps] == anchor[:, None]).argmax(axis=1)
    rightmost = last + SPAN - 1 - (grams[last[:, None] + steps[::-1]] == anchor[:, None]).argmax(axis=1)
    return start, last, anchor, text, leftmost != rightmost


#: Places in a text travel as one number: start, then size.
SIZE_BITS = 30
#: Documents that a task unpacks at a time.
ROWS = 1000
RUN_SCHEMA = "key long, content long, doc long, place long, copied boolean, periodic boolean, split boolean"


def _place(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    return (start << SIZE_BITS) | (stop - start)


def _ends(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start = place >> SIZE_BITS
    return start, start + (place & ((1 << SIZE_BITS) - 1))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def _merged(docs: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents and places of the same bytes without overlaps."""
    order = np.lexsort((start, docs))
    docs, start, stop = docs[order], start[order], stop[order]
    nth = np.cumsum(np.concatenate([[0], docs[1:] != docs[:-1]])) << 40  # keeps documents apart on one line
    reached = np.maximum.accumulate(nth + stop)
    first = np.flatnonzero(np.concatenate([[True], (nth + start)[1:] > reached[:-1]]))
    last = np.append(first[1:], len(docs)) - 1
    return docs[first], _place(start[first], reached[last] - nth[last])


def _packed(docs: DataFrame, text_col: str) -> DataFrame:
    """The documents with ``text_col`` as compressed UTF-8, which halves what a join by id has to move."""
    schema = T.StructType([T.StructField(f.name, T.BinaryType()) if f.name == text_col else f for f in docs.schema])
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in _parts(batches):
            arrays = batch.columns
            arrays[at] = pa.array([compress((t or "").encode("utf-8", "surrogatepass")) for t in arrays[at].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return docs.mapInArrow(run, schema)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All runs of a batch; of runs with equal text only the earliest stays open, the others are copies already.

    Where texts around an anchor differ, they are split: ``key`` is the text and
    ``content`` the anchor.  The first of them also goes under its anchor, marked
    periodic, so that runs of other batches there stay open.
    """
    for batch in _parts(batches):
        found = [find_runs((t or "").encode("utf-8", "surrogatepass")) for t in batch.column(1).to_pylist()]
        if not found:
            continue
        docs = np.repeat(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64), [len(f[0]) for f in found])
        start, last, anchor, text, periodic = (np.concatenate(c) for c in zip(*found, strict=True))
        order = np.lexsort((start, docs, text, anchor))
        docs, start, last, anchor, text = docs[order], start[order], last[order], anchor.view(np.int64)[order], text.view(np.int64)[order]
        copied = _later(anchor, text, docs, start)
        _, first, group = np.unique(anchor, return_index=True, return_inverse=True)
        differ = np.bincount(group[~copied], minlength=len(first)) > 1
        split = differ[group] & ~copied
        key = np.where(copied, np.arange(len(docs)), np.where(split, text, anchor))  # copies need no company, so any task will do
        content = np.where(split, anchor, text)
        columns = key, content, docs, _place(start, last + LENGTH), copied, periodic[order], split
        sent = first[differ]
        extra = anchor[sent], text[sent], docs[sent], columns[3][sent], copied[sent], np.ones(len(sent), bool), np.zeros(len(sent), bool)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(c)) for c in zip(columns, extra, strict=True)],
            names=["key", "content", "doc", "place", "copied", "periodic", "split"])


def _later(anchor: np.ndarray, text: np.ndarray, docs: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For sorted runs, which have an earlier one with the same text; a repeated row is no earlier than itself."""
    if not len(docs):
        return np.zeros(0, bool)
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    return (docs != docs[head]) | (start != start[head])


MARK_SCHEMA = "doc long, place long, anchor long, open boolean"


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From runs sorted by key, content and place: cuts for copies, and open runs where texts around an anchor differ or repeat themselves."""
    def judged(t: pa.Table) -> pa.RecordBatch:
        key, content, docs, place, copied, periodic, split = (c.to_numpy() for c in t.columns)
        live = ~copied
        later = copied.copy()
        later[live] = _later(key[live], content[live], docs[live], place[live])
        _, group = np.unique(key, return_inverse=True)
        texts, repeating = np.bincount(group[~later]), np.bincount(group[live & periodic])
        several = np.zeros(group.max() + 1, bool)
        several[: len(texts)] = texts > 1
        several[: len(repeating)] |= repeating > 0
        mixed = ~later & (several[group] | split)
        anchor = np.where(split, content, key)
        keep = later | mixed
        return pa.RecordBatch.from_arrays(
            [pa.array(c[keep]) for c in (docs, place, anchor, mixed)], names=["doc", "place", "anchor", "open"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))  # the last anchor may go on in the next batch
        if cut or held and held[-1].column(0)[-1].as_py() != keys[0]:
            yield judged(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield judged(pa.Table.from_batches(held))


def maximal_repeats(text: np.ndarray, ends: np.ndarray, suffixes: np.ndarray, place: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Maximal repeats of at least ``LENGTH`` bytes among ``suffixes``: length, and the indices of all occurrences.

    ``text`` holds the neighbourhoods one after the other, ``ends`` where each
    suffix's neighbourhood ends, ``place`` whether a suffix starts one.
    """
    room = ends - suffixes
    padded = np.concatenate([text, np.zeros(LENGTH + SPAN, np.uint8)])
    eights = np.ndarray((len(padded) - 7,), ">u8", padded, strides=(1,))

    def word(k: int) -> np.ndarray:
        """Bytes k to k+7 of every suffix as a number, zero from the end of its neighbourhood on."""
        beyond = np.clip(8 - (room - k), 0, 8)
        masks = np.array([((1 << 64) - 1) >> 8 * b << 8 * b if b < 8 else 0 for b in range(9)], np.uint64)
        return eights[suffixes + k].astype(np.uint64) & masks[beyond]

    words = range(0, int(room.max()), 8)
    order = np.arange(len(suffixes))
    for k in reversed(words):  # one stable sort per word, so that only one word is held at a time
        order = order[np.argsort(word(k)[order], kind="stable")]
    common, same = np.zeros(len(order) - 1, np.int64), np.ones(len(order) - 1, bool)
    for k in words:  # whole equal words, then the equal bytes of the first word that differs
        w = word(k)[order]
        differ = w[1:] ^ w[:-1]
        common[same] += sum((differ[same] < np.uint64(1 << 8 * b)).astype(np.int64) for b in range(8))
        same &= differ == 0
    at, room = suffixes[order], room[order]
    common = np.minimum(common, np.minimum(room[1:], room[:-1]))
    before = np.where(place[order], -1 - np.arange(len(order)), text[np.maximum(at - 1, 0)].astype(np.int64))
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])
    stack: list[tuple[int, int]] = []  # common-prefix length and left end of the open intervals
    for i, length in enumerate([*common.tolist(), 0]):
        left = i
        while stack and stack[-1][0] > length:
            depth, left = stack.pop()
            if changes[i] > changes[left]:
                yield depth, order[left : i + 1]
        if length >= LENGTH and (not stack or stack[-1][0] < length):
            stack.append((length, left))


CUT_SCHEMA = "doc long, place long"
#: ``bytes`` is null for a single string, of which ``anchor`` is the hash; ``copied`` places are cut as they are.
NEAR_SCHEMA = "anchor long, doc long, place long, bytes binary, copied boolean"


def _cuts(docs: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    columns = _merged(docs, start, stop) if len(docs) else (np.zeros(0, np.int64),) * 2
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc", "place"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts for all later occurrences of the maximal repeats among neighbourhoods, and of single strings, sorted by anchor and place."""
    def cuts(t: pa.Table) -> pa.RecordBatch:
        docs, first = t.column("doc").to_numpy(), _ends(t.column("place").to_numpy())[0]
        pieces = t.column("bytes").to_pylist()
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        text = np.frombuffer(b"".join(pieces), np.uint8)
        begin = np.cumsum(sizes) - sizes
        starts = sizes - LENGTH + 1
        of = np.repeat(np.arange(len(pieces)), starts)
        inside = np.arange(len(of)) - np.repeat(np.cumsum(starts) - starts, starts)
        suffixes = begin[of] + inside
        sums, down = _sums(text)
        hashed = (sums[suffixes + LENGTH - 7] - sums[suffixes]) * down[suffixes]
        order = np.argsort(hashed)
        same = hashed[order][1:] == hashed[order][:-1]
        shared = np.zeros(len(of), bool)  # a suffix whose first LENGTH bytes occur once is in no interval
        shared[order[1:][same]] = shared[order[:-1][same]] = True
        of, inside, suffixes = of[shared], inside[shared], suffixes[shared]
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(of):
            doc, start = docs[of], first[of] + inside
            rank = np.empty(len(of), np.int64)
            rank[np.lexsort((start, doc))] = np.arange(len(of))
            for length, members in maximal_repeats(text, (begin + sizes)[of], suffixes, inside == 0):
                earliest = members[np.argmin(rank[members])]
                later = members[(doc[members] != doc[earliest]) | (start[members] != start[earliest])]
                out.append((doc[later], start[later], start[later] + length))
        return _cuts(*(np.concatenate(c) for c in zip(*out, strict=True))) if out else _cuts(*[np.zeros(0, np.int64)] * 3)

    held, n = [], 0
    head = [np.zeros(0, np.int64)] * 3  # the earliest place of the last string, which may go on in the next batch
    for batch in batches:
        single = batch.column(3).is_null()
        strings, batch = batch.filter(single), batch.filter(pc.invert(single))
        if strings.num_rows:
            key, docs, place, _, copied = (c.to_numpy(zero_copy_only=False) for c in strings.columns)
            yield _cuts(docs[copied], *_ends(place[copied]))
            key, docs, start = (np.concatenate(c) for c in zip(head, (key[~copied], docs[~copied], _ends(place[~copied])[0]), strict=True))
            later = _later(key, key, docs, start)
            yield _cuts(docs[later], start[later], start[later] + LENGTH)
            at = np.searchsorted(key, key[-1:])
            head = [key[at], docs[at], start[at]]
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        for part in np.split(np.arange(len(keys)), np.flatnonzero(keys[1:] != keys[:-1]) + 1):
            if n >= ARRAY_SIZE and held[-1].column(0)[-1].as_py() != keys[part[0]]:
                yield cuts(pa.Table.from_batches(held))
                held, n = [], 0
            held.append(piece := batch.slice(int(part[0]), len(part)))
            n += sum(len(b) - LENGTH + 1 for b in piece.column(3).to_pylist())
    if held:
        yield cuts(pa.Table.from_batches(held))


def _strings(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    """Every string of the runs ``(doc, start, text)`` under its hash; those with an earlier equal among them are copies already."""
    sizes = [len(text) - LENGTH + 1 for _, _, text in rows]
    docs = np.repeat(np.array([doc for doc, _, _ in rows], np.int64), sizes)
    start = np.concatenate([np.arange(at, at + n) for (_, at, _), n in zip(rows, sizes, strict=True)])
    hashes = []
    for (_, _, text), n in zip(rows, sizes, strict=True):
        sums, down = _sums(np.frombuffer(text, np.uint8))
        hashes.append(_mix((sums[LENGTH - 7 :] - sums[: -(LENGTH - 7)]) * down[:n]).view(np.int64))
    key = np.concatenate(hashes)
    order = np.lexsort((start, docs, key))
    key, docs, start = key[order], docs[order], start[order]
    later = _later(key, key, docs, start)
    cut_docs, cut_place = _merged(docs[later], start[later], start[later] + LENGTH) if later.any() else (docs[:0], start[:0])
    columns = (
        np.concatenate([key[~later], np.arange(len(cut_docs))]), np.concatenate([docs[~later], cut_docs]),
        np.concatenate([_place(start, start + LENGTH)[~later], cut_place]),
    )
    copied = np.arange(len(columns[0])) >= len(columns[0]) - len(cut_docs)
    return pa.RecordBatch.from_arrays(
        [*map(pa.array, columns), pa.nulls(len(copied), pa.binary()), pa.array(copied)], names=["anchor", "doc", "place", "bytes", "copied"])


def _neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of every open run under its anchor, or string by string where the run has none."""
    expand = zstandard.ZstdDecompressor().decompress
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.bool_()]
    for batch in _parts(batches):
        rows, crowded, n = [], [], 0
        for doc, packed, runs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            raw = expand(packed)
            for r in runs:
                start, stop = _ends(r["place"])
                if stop > len(raw):
                    continue
                if r["anchor"] is not None:
                    rows.append((r["anchor"], doc, r["place"], raw[start:stop], False))
                    continue
                crowded.append((doc, start, raw[start:stop]))
                n += stop - start
                if n >= 10 * ARRAY_SIZE:
                    yield _strings(crowded)
                    crowded, n = [], 0
        if crowded:
            yield _strings(crowded)
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["anchor", "doc", "place", "bytes", "copied"])


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Byte ranges ``(doc, place)``, start and size in one number, that together cover every later occurrence of a repeated string.

    A string of ``LENGTH`` bytes is repeated where it also starts in a document
    with a smaller id, or earlier in the same one.  Ranges may overlap.  Rows
    that repeat an id are taken for the same document; rows without one are
    not compared.
    """
    ship_package(docs.sparkSession)
    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    runs = texts.mapInArrow(_runs, RUN_SCHEMA)
    marks = stored(
        runs.repartition("key").sortWithinPartitions("key", "content", "doc", "place").mapInArrow(_mark, MARK_SCHEMA), "marks")
    runs = marks.filter("open").select("doc", "place", "anchor")
    crowded = stored(runs.groupBy("anchor").count().filter(F.col("count") > CROWD).select(F.col("anchor").alias("crowded")), "crowded-anchors")
    runs = runs.join(crowded, F.col("anchor") == F.col("crowded"), "left").withColumn("anchor", F.when(F.isnull("crowded"), F.col("anchor")))
    by_doc = runs.groupBy("doc").agg(F.collect_set(F.struct("place", "anchor")).alias("runs"))
    near = _packed(texts, "text").join(by_doc, "doc").select("doc", "text", "runs").mapInArrow(_neighbourhoods, NEAR_SCHEMA)
    repeats = near.repartition("anchor").sortWithinPartitions("anchor", "doc", "place").mapInArrow(_repeats, CUT_SCHEMA)
    return marks.filter("not open").select("doc", "place").union(repeats)


def cut(raw: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """What is left of ``raw`` without ``spans``, the number of bytes cut, and of maximal cut runs."""
    left, at, runs = [], 0, 0
    reached = -1
    for start, stop in sorted(spans):
        start, stop = min(start, len(raw)), min(stop, len(raw))
        if start > reached:
            runs += stop > start
            left.append(raw[at:start])
        reached = at = max(reached, stop, at)
    left.append(raw[at:])
    kept = b"".join(left)
    return kept, len(raw) - len(kept), runs


def _spans_by_document(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    spans = repeated_spans(docs, id_col, text_col).groupBy("doc").agg(F.collect_list("place").alias("_spans"))
    return spans.withColumnRenamed("doc", "_doc")


def _cut_batch(texts: pa.Array, spans: pa.Array) -> Iterator[tuple[bytes, bytes, int, int]]:
    """For each packed text its bytes, the bytes left, and the numbers of bytes and of runs cut."""
    expand = zstandard.ZstdDecompressor().decompress
    for packed, places in zip(texts.to_pylist(), spans, strict=True):
        raw = expand(packed)
        found = np.array(places.as_py() or [], np.int64)
        yield raw, *cut(raw, list(zip(*(e.tolist() for e in _ends(found)), strict=True)))


def repeat_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of every document.

    Null and empty texts have nothing to remove.
    """
    spans = _spans_by_document(docs, id_col, text_col)
    joined = _packed(docs.select(F.col(id_col), F.col(text_col).alias("_text")), "_text").join(spans, F.col(id_col) == F.col("_doc"), "left")
    names = [id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            rows = [(len(raw), removed, runs, hashlib.sha256(kept).hexdigest())
                    for raw, kept, removed, runs in _cut_batch(batch.column(1), batch.column(2))]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            types = [pa.int64()] * 3 + [pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names=names)

    kind = docs.schema[id_col].dataType.simpleString()
    return joined.select(id_col, "_text", "_spans").mapInArrow(
        run, f"`{id_col}` {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """All documents with all their columns, their texts without repeated strings.

    A character that a cut would halve goes whole.  A text may end up empty.
    ``length_col``, when given, is rewritten to the new length in code points.
    """
    spans = _spans_by_document(docs, id_col, text_col)
    schema, at = docs.schema, docs.columns.index(text_col)
    length_at = docs.columns.index(length_col) if length_col else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            arrays = batch.columns[:-1]
            kept = [k.decode("utf-8", "ignore") for _, k, _, _ in _cut_batch(arrays[at], batch.column(len(arrays)))]
            arrays[at] = pa.array(kept, pa.string())
            if length_at is not None:
                arrays[length_at] = pa.array(list(map(len, kept)), type=arrays[length_at].type)
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    packed = _packed(docs, text_col)
    return packed.join(spans, packed[id_col] == F.col("_doc"), "left").drop("_doc").mapInArrow(run, schema)
