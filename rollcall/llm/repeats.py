"""Removing long repeats with a run-length index of shared passages.

A byte goes when it is covered by a string of 50 bytes that also starts in an
earlier document.  Work is spent where texts repeat:

1. Every 50-byte window is represented by the smallest hash among its 24-byte
   strings.  Equal windows have equal hashes, and neighbouring windows mostly
   share theirs, so a text needs one hash for about 14 bytes.  Hashes that occur
   in a single document settle their windows at once.
2. What is left of a text is cut into pieces of some 110 windows where its own
   hashes say so, which cuts copies alike.  A piece that an earlier document holds
   too goes as a whole.  The others are fresh: each different piece stays in its
   earliest document, so whatever an earlier document holds is still found there.
3. In the fresh pieces, stretches of windows under a shared hash are mostly equal, and then their
   earliest document holds every window first.  Where they differ, as at the ends
   of a shared passage, they are indexed: their suffixes are sorted, and the bytes
   before them (the Burrows-Wheeler transform) are kept as runs with the documents
   sampled at each run's ends.  A hash with very many different stretches is divided
   over several indexes, and the earliest document of each window is found among them all.
4. The stretches stream through the index from their last byte to their first.  Each step
   follows the transform by one byte and tells whether the match is still a window long,
   and which document holds it first.  The matches are marked in the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.tokens import mix
from rollcall.operators.ordering import materialize

WINDOW = 50
GRAM = 24
# One in so many stretches starts a new piece.
PIECE_STRETCHES = 8
# Windows indexed together; the stretches of one hash are divided only if it is crowded.
INDEXED_WINDOWS = 1 << 19
# A hash with more different stretches than this is crowded, and divided into parts of about this many.
CROWD = 4096
# Texts are hashed together in blocks of about this many bytes.
BLOCK_BYTES = 1 << 18
# Longer stretches (of periodic text) are cut.
STRETCH_WINDOWS = 256
# One hash stands for about so many bytes of text.
HASH_BYTES = 14
# The bitmap of shared hashes has four to eight bits for each hash of the corpus, and at most
# 2 to this power (128 MB).  With more hashes it lets more through, which costs time only.
FILTER_BITS = 30
# Hashes are counted in pages of at most about this many.
PAGE_HASHES = 1 << 18

# A random value for each byte and a factor for each doubling of a string's length.
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_FACTORS = mix(np.arange(1001, 1006, dtype=np.uint64)) | np.uint64(1)


def window_hashes(text: bytes) -> np.ndarray:
    """For every window of ``text`` the smallest hash of the 24-byte strings in it."""
    if len(text) < WINDOW:
        return np.empty(0, np.uint64)
    # The hash of a string joins those of its two halves, up to 16 bytes and then 16 + 8.
    by_size = {1: _BYTES[np.frombuffer(text, np.uint8)]}
    for factor, left, right in zip(_FACTORS, (1, 2, 4, 8, 16), (1, 2, 4, 8, 8)):
        after = by_size[right][left:]
        joined = by_size[left][: len(after)] * factor
        joined += after
        by_size[left + right] = joined
    lowest = by_size[GRAM]
    lowest ^= lowest >> np.uint64(32)
    lowest *= _FACTORS[0]
    lowest ^= lowest >> np.uint64(29)
    size, grams = 1, WINDOW - GRAM + 1
    while size < grams:
        step = min(size, grams - size)
        lowest = np.minimum(lowest[: len(lowest) - step], lowest[step:])
        size += step
    return lowest


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Texts to hash together, each time with the row of the first."""
    block, size, first = [], 0, 0
    for row, text in enumerate(texts, 1):
        block.append(text.as_py())
        size += len(block[-1])
        if size >= BLOCK_BYTES:
            yield first, block
            block, size, first = [], 0, row
    if block:
        yield first, block


def _next(stops: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each of ``places`` the next place where ``stops`` is true, or the end."""
    found = np.flatnonzero(np.r_[stops, True])
    return found[np.searchsorted(found, places, "right")]


def _stretches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(text, hash, first window, number of windows)`` of the stretches under one hash."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    hashes = window_hashes(b"".join(texts))
    if not len(hashes):
        return np.empty(0, np.int64), hashes, np.empty(0, np.int64), np.empty(0, np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(hashes)]
    whole = np.arange(WINDOW, len(hashes) + WINDOW) <= ends[owner]
    opens = np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])]
    starts = np.flatnonzero(opens & whole)
    lengths = _next(opens | ~whole, starts) - starts
    if len(starts) and lengths.max() > STRETCH_WINDOWS:
        parts = -(-lengths // STRETCH_WINDOWS)
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        stops = np.repeat(starts + lengths, parts)
        starts = np.repeat(starts, parts) + within * STRETCH_WINDOWS
        lengths = np.minimum(stops - starts, STRETCH_WINDOWS)
    owner = owner[starts]
    return owner, hashes[starts], starts - (ends - sizes)[owner], lengths


def _power(n: int) -> int:
    """The smallest power of two, as an exponent, that is at least ``n``."""
    return max(n - 1, 0).bit_length()


def _repeated(texts: DataFrame):
    """The broadcast bitmap of the hashes that occur in more than one of ``texts``.

    Each hash has its place in the bitmap.  Hashes travel as pages, each for one stretch of
    places, with 32 bits of every hash: once for one document of a batch, and twice for more.
    """
    n = (texts.agg(F.sum(F.octet_length(texts.columns[0]))).first()[0] or 0) // HASH_BYTES + 1
    bits = min(max(_power(4 * n), 16), FILTER_BITS)
    pages = min(_power(-(-n // PAGE_HASHES)), bits - 3)
    inner = np.uint64(bits - pages)

    def listed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [np.empty(0, np.uint64)]
            for _, block in _blocks(part.column(0)):
                owner, hashes, _, _ = _stretches(block)
                order = np.argsort(hashes, kind="stable")
                owner, hashes = owner[order], hashes[order]
                again = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
                found.append(hashes[np.r_[True, ~again][: len(hashes)]])
            hashes = np.concatenate(found)
            page = hashes >> inner & np.uint64((1 << pages) - 1)
            # The place in the page, and above it as many further bits as make 32.
            rest = hashes & np.uint64((1 << int(inner)) - 1) | hashes >> np.uint64(bits) << inner
            hashes = np.sort(page << np.uint64(32) | rest & np.uint64(0xFFFFFFFF))
            hashes = hashes[np.r_[True, True, hashes[2:] != hashes[:-2]][: len(hashes)]]
            page = (hashes >> np.uint64(32)).astype(np.int64)
            cuts = np.flatnonzero(np.r_[True, page[1:] != page[:-1]][: len(page)])
            slices = np.split(hashes.astype(np.uint32), cuts[1:]) if len(cuts) else []
            columns = [pa.array(page[cuts]), pa.array([x.tobytes() for x in slices], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["page", "hashes"])

    def shared(held: list[bytes]) -> bytes:
        """The page's part of the bitmap."""
        hashes = np.sort(np.frombuffer(b"".join(held), np.uint32))
        twice = hashes[1:][hashes[1:] == hashes[:-1]]
        flags = np.zeros(1 << (bits - pages), bool)
        flags[twice & np.uint32(len(flags) - 1)] = True
        return np.packbits(flags, bitorder="little").tobytes()

    def counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page, held = None, []
        for part in parts:
            done = []
            for number, hashes in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                if number != page and held:
                    done.append((page, shared(held)))
                    held = []
                page = number
                held.append(hashes)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["page", "bits"])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([page]), pa.array([shared(held)])], ["page", "bits"])

    lists = texts.mapInArrow(listed, "page long, hashes binary").repartition("page").sortWithinPartitions("page")
    bitmap = np.zeros(1 << (bits - 3), np.uint8)
    size = len(bitmap) >> pages
    for page, found in lists.mapInArrow(counted, "page long, bits binary").toLocalIterator():
        bitmap[page * size : (page + 1) * size] = np.frombuffer(found, np.uint8)
    return texts.sparkSession.sparkContext.broadcast(bitmap)


def _bitmap(hashes: DataFrame):
    """The broadcast bitmap of ``hashes``; it only saves work."""
    bits = min(max(_power(8 * hashes.count()), 16), FILTER_BITS)
    slot = F.col("hash").bitwiseAND(F.lit((1 << bits) - 1))
    pages = hashes.groupBy(F.shiftright(slot, 15)).agg(F.bitmap_construct_agg(slot.bitwiseAND(F.lit(32767)))).toLocalIterator()
    bitmap = np.zeros(1 << (bits - 3), np.uint8)
    for page, found in pages:
        bitmap[page * 4096 : (page + 1) * 4096] = np.frombuffer(found, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(bitmap)


def _in_bitmap(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` the bitmap holds."""
    slots = (hashes & np.uint64(8 * len(bitmap) - 1)).astype(np.int64)
    return (bitmap[slots >> 3] >> (slots & 7) & 1).astype(bool)


def _pieces(texts: DataFrame, bitmap) -> DataFrame:
    """``(doc_id, at, piece, digest)`` of the parts of texts under hashes in ``bitmap``."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = []
            for row, block in _blocks(part.column(1)):
                owner, hashes, starts, lengths = _stretches(block)
                shared = _in_bitmap(hashes, bitmap.value)
                follows = np.r_[False, shared[:-1] & (owner[1:] == owner[:-1])][: len(shared)]
                cut = (hashes % np.uint64(PIECE_STRETCHES) == 0) | ~follows
                firsts = np.flatnonzero(shared & cut)
                # A piece ends where the next one starts or where the shared part does.
                last = _next(~shared | cut, firsts) - 1
                ends = (starts + lengths)[last] + WINDOW - 1
                for i, a, b in zip(owner[firsts].tolist(), starts[firsts].tolist(), ends.tolist()):
                    piece = block[i][a:b]
                    rows.append((part.column(0)[row + i].as_py(), a, piece, xxhash.xxh3_128_digest(piece)))
            if rows:
                types = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
                columns = [pa.array(x, t) for x, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "at", "piece", "digest"])

    return texts.mapInArrow(batches, "doc_id long, at long, piece binary, digest binary")


def _shared(texts: list[bytes], bitmap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes], list[int]]:
    """``(texts, hashes, starts, bytes, digests)`` of the stretches whose hash is in ``bitmap``."""
    owner, hashes, starts, lengths = _stretches(texts)
    kept = np.flatnonzero(_in_bitmap(hashes, bitmap))
    owner, starts, ends = owner[kept], starts[kept], (starts + lengths)[kept] + WINDOW - 1
    found = [texts[i][a:b] for i, a, b in zip(owner.tolist(), starts.tolist(), ends.tolist())]
    return owner, hashes[kept].view(np.int64), starts, found, [xxhash.xxh3_64_intdigest(p) >> 1 for p in found]


def _distinct_stretches(pieces: DataFrame, bitmap) -> DataFrame:
    """``(hash, digest, doc_id, stretch)``: in each batch of pieces every stretch once, with its earliest document."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows: dict[int, tuple] = {}
            # Later documents first, so that the earliest one stays.
            part = part.sort_by([("doc_id", "descending")])
            keys = part.column(0).to_numpy(zero_copy_only=False)
            for row, block in _blocks(part.column(1)):
                owner, hashes, _, found, digests = _shared(block, bitmap.value)
                rows.update(zip(digests, zip(hashes.tolist(), digests, keys[row + owner].tolist(), found)))
            if rows:
                types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                columns = [pa.array(x, t) for x, t in zip(zip(*rows.values()), types)]
                yield pa.RecordBatch.from_arrays(columns, ["hash", "digest", "doc_id", "stretch"])

    return pieces.mapInArrow(batches, "hash long, digest long, doc_id long, stretch binary")


def _places(pieces: DataFrame, bitmap) -> DataFrame:
    """``(doc_id, at, windows, hash, digest)`` of every stretch that may be shared."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            keys, offsets = (part.column(i).to_numpy(zero_copy_only=False) for i in (0, 2))
            for row, block in _blocks(part.column(1)):
                owner, hashes, starts, found, digests = _shared(block, bitmap.value)
                windows = np.fromiter(map(len, found), np.int32, len(found)) - np.int32(WINDOW - 1)
                columns = [keys[row + owner], offsets[row + owner] + starts, windows, hashes, digests]
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "at", "windows", "hash", "digest"]
                )

    return pieces.mapInArrow(batches, "doc_id long, at long, windows int, hash long, digest long")


class RunLengthIndex:
    """Run-compressed transform of stretches, with documents sampled at run ends.

    Suffixes are sorted by their first 49 bytes, then by the byte before them and by
    document.  Suffixes that begin alike form a group, and a run is a stretch of
    equal bytes before the suffixes of one group.  Such a byte and the 49 after it
    are a window, so the first sample of a run is the earliest document that holds it.
    Each run also knows the group of the suffixes that start one byte earlier, where the
    search goes on.
    """

    def __init__(self, stretches: list[bytes], docs: np.ndarray) -> None:
        text = np.frombuffer(b"".join(stretches) + bytes(8), np.uint8)
        sizes = np.fromiter(map(len, stretches), np.int64, len(stretches))
        suffixes = sizes - WINDOW + 2
        firsts = np.cumsum(suffixes) - suffixes
        within = np.arange(suffixes.sum()) - np.repeat(firsts, suffixes)
        positions = within + np.repeat(np.cumsum(sizes) - sizes, suffixes)
        owner = np.repeat(docs, suffixes)
        before = np.where(within == 0, 256, text[positions - 1].astype(np.int64))
        # Eight bytes at a time as numbers; the last word overlaps the one before.
        words = np.lib.stride_tricks.sliding_window_view(text, 8)
        keys = [
            np.ascontiguousarray(words[positions + k]).view(">u8").ravel().astype(np.uint64)
            for k in [*range(0, WINDOW - 9, 8), WINDOW - 9]
        ]
        order = np.lexsort([owner, before, *reversed(keys)])
        opens = np.zeros(len(order), bool)
        opens[:1] = True
        for key in keys:
            ranked = key[order]
            opens[1:] |= ranked[1:] != ranked[:-1]
        groups = np.cumsum(opens) - 1
        #: The 49 bytes of each group, in order.
        self.beginnings = _strings(text, positions[order[opens]])
        before, owner = before[order], owner[order]
        heads = np.flatnonzero(opens | np.r_[True, before[1:] != before[:-1]][: len(order)])
        self.bytes, self.groups = before[heads], groups[heads]
        self.lengths = np.diff(np.r_[heads, len(order)])
        self.sampled = np.stack([owner[heads], owner[heads + self.lengths - 1]])
        group_of = np.empty(len(order), np.int64)
        group_of[order] = groups
        # A run of stretch starts leads nowhere, and no byte of a text asks for it.
        self.onward = group_of[order[heads] - 1]

    def runs(self, stretches: list[bytes]) -> np.ndarray:
        """For each window of each stretch, one after the other, its run, or -1 where no stretch of the index holds it."""
        text = np.frombuffer(b"".join(stretches), np.uint8)
        sizes = np.fromiter(map(len, stretches), np.int64, len(stretches))
        counts = np.maximum(sizes - WINDOW + 1, 0)
        starts, outputs = np.cumsum(sizes) - sizes, np.cumsum(counts) - counts
        found = np.full(counts.sum(), -1)
        codes = self.groups * 257 + self.bytes
        group = np.full(len(stretches), -1)
        active, step = np.flatnonzero(counts), 0
        while len(active):
            at = counts[active] - 1 - step
            # A search starts, or starts anew after a mismatch, with the 49 bytes after the next one.
            lost = group[active] < 0
            if lost.any():
                wanted = _strings(text, (starts[active] + at + 1)[lost])
                place = np.minimum(np.searchsorted(self.beginnings, wanted), len(self.beginnings) - 1)
                group[active[lost]] = np.where(self.beginnings[place] == wanted, place, -1)
            code = group[active] * 257 + text[starts[active] + at]
            run = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
            held = (group[active] >= 0) & (codes[run] == code)
            found[outputs[active] + at] = np.where(held, run, -1)
            group[active] = np.where(held, self.onward[run], -1)
            step += 1
            active = active[counts[active] > step]
        return found

    def earliest(self, stretches: list[bytes]) -> list[np.ndarray]:
        """For each window of each stretch the earliest document that holds it, or -1 where none does."""
        run = self.runs(stretches)
        counts = [max(len(s) - WINDOW + 1, 0) for s in stretches]
        return np.split(np.where(run >= 0, self.sampled[0][run], -1), np.cumsum(counts)[:-1])


def _strings(text: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The 49 bytes from each of ``positions``, as strings that sort by byte."""
    taken = np.lib.stride_tricks.sliding_window_view(text, WINDOW - 1)[positions]
    return np.ascontiguousarray(taken).view(f"S{WINDOW - 1}").ravel()


def _matches(stretches: DataFrame) -> DataFrame:
    """``(digest, matches)``: windows ``first`` to ``last`` of a stretch and their earliest document."""

    def matched(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        digests, docs, pieces = zip(*rows)
        found = []
        for docs_of in RunLengthIndex(list(pieces), np.array(docs, np.int64)).earliest(list(pieces)):
            cuts = np.flatnonzero(np.r_[True, docs_of[1:] != docs_of[:-1]])
            ends = np.r_[cuts[1:], len(docs_of)] - 1
            found.append([{"first": a, "last": b, "doc": d} for a, b, d in zip(cuts.tolist(), ends.tolist(), docs_of[cuts].tolist())])
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("doc", pa.int64())]))
        return pa.RecordBatch.from_arrays([pa.array(digests, pa.int64()), pa.array(found, kind)], ["digest", "matches"])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, windows, last = [], 0, None
        for part in parts:
            for key, digest, doc, piece in zip(*(part.column(i).to_pylist() for i in range(4))):
                if windows >= INDEXED_WINDOWS and key != last:
                    yield matched(held)
                    held, windows = [], 0
                # Batches repeat a stretch; sorted, its earliest document comes first.
                if held and held[-1][0] == digest:
                    continue
                held.append((digest, doc, piece))
                windows, last = windows + len(piece) - WINDOW + 1, key
        if held:
            yield matched(held)

    by_hash = stretches.repartition("hash").sortWithinPartitions("hash", "digest", "doc_id")
    return by_hash.mapInArrow(batches, "digest long, matches array<struct<first:int,last:int,doc:long>>")


def _crowded_matches(stretches: DataFrame, crowd: int) -> DataFrame:
    """``(digest, matches)`` like :func:`_matches`, for hashes with ``n`` stretches, however many.

    Each part's index gives every different window once, with its earliest document
    there and its places; the smallest document over all parts then counts.
    """

    def indexed(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        digests, docs, pieces = zip(*rows)
        index = RunLengthIndex(list(pieces), np.array(docs, np.int64))
        run = index.runs(list(pieces))
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces)) - WINDOW + 1
        order = np.argsort(run, kind="stable")
        ranked = run[order]
        heads = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
        at = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
        holder = np.repeat(np.arange(len(pieces)), counts)
        windows = [
            xxhash.xxh3_128_digest(pieces[i][a : a + WINDOW])
            for i, a in zip(holder[order[heads]].tolist(), at[order[heads]].tolist())
        ]
        owner = np.array(digests, np.int64)[holder]
        places = pa.StructArray.from_arrays([pa.array(owner[order]), pa.array(at[order].astype(np.int32))], ["digest", "at"])
        ends = pa.array(np.r_[heads, len(order)].astype(np.int32))
        columns = [pa.array(windows, pa.binary()), pa.array(index.sampled[0][ranked[heads]]), pa.ListArray.from_arrays(ends, places)]
        return pa.RecordBatch.from_arrays(columns, ["window", "doc", "places"])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, windows = [], 0
        for part in parts:
            for digest, doc, piece in zip(*(part.column(i).to_pylist() for i in range(3))):
                # Sorted, a repeated stretch comes first with its earliest document.
                if held and held[-1][0] == digest:
                    continue
                if windows >= INDEXED_WINDOWS:
                    yield indexed(held)
                    held, windows = [], 0
                held.append((digest, doc, piece))
                windows += len(piece) - WINDOW + 1
        if held:
            yield indexed(held)

    salt = F.pmod("digest", F.ceil(F.col("n") / crowd))
    dealt = stretches.withColumn("salt", salt).repartition("hash", "salt").sortWithinPartitions("hash", "digest", "doc_id")
    windows = materialize(
        dealt.select("digest", "doc_id", "stretch").mapInArrow(
            batches, "window binary, doc long, places array<struct<digest:long,at:int>>"
        )
    )
    earliest = windows.groupBy("window").agg(F.min("doc").alias("doc"))
    return (
        windows.select("window", "places")
        .join(earliest, "window")
        .select(F.explode("places").alias("p"), "doc")
        .groupBy("p.digest")
        .agg(F.collect_list(F.struct(F.col("p.at").alias("first"), F.col("p.at").alias("last"), "doc")).alias("matches"))
    )


def _cut(texts: DataFrame) -> DataFrame:
    """Remove the marked spans of ``(doc_id, text, spans)`` and describe what stays."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = []
            for key, text, spans in zip(part.column(0), part.column(1), part.column(2)):
                body, kept, at, n = text.as_py(), [], 0, 0
                for span in sorted(spans.as_py() or [], key=lambda s: s["start"]):
                    if span["start"] > at or not n:
                        kept.append(body[at : span["start"]])
                        n += 1
                    at = max(at, span["end"])
                kept = b"".join([*kept, body[at:]])
                rows.append((key.as_py(), len(body), len(body) - len(kept), n, sha256(kept).hexdigest()))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    return texts.mapInArrow(batches, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", crowd: int = CROWD) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)``, one row per document.

    Texts count as UTF-8 bytes, a null one as empty, and matches stay within
    documents.  All matches are judged on the input.  Ids tell documents apart
    and must not repeat; a document without an id keeps all its bytes and takes
    none from others.
    """
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), body.alias("text"))
    named = texts.where(F.col("doc_id").isNotNull())
    repeated = _repeated(named.select("text"))
    pieces = materialize(_pieces(named, repeated))
    repeated.destroy()
    held = pieces.groupBy("digest").agg(F.min("doc_id").alias("doc"))
    copied = pieces.select("doc_id", "at", "digest", F.length("piece").alias("size")).join(held, "digest").where("doc < doc_id")
    fresh = materialize(pieces.join(held, "digest").where("doc = doc_id").select("doc_id", "piece", "at"))
    repeated = _repeated(fresh.select("piece"))
    places = materialize(_places(fresh, repeated))
    repeated.destroy()
    distinct = materialize(
        places.groupBy("hash", "digest").agg(F.min("doc_id").alias("doc"), F.max("windows").alias("windows"))
    )
    differing = materialize(distinct.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
    whole = F.array(F.struct(F.lit(0).alias("first"), (F.col("windows") - 1).alias("last"), "doc"))
    equal = distinct.join(differing, "hash", "left_anti").select("digest", whole.alias("matches"))
    calm, crowded = differing.where(F.col("n") <= crowd), differing.where(F.col("n") > crowd)
    # The bitmap lets some stretches through whose hash has equal ones only.
    listed = _bitmap(calm)
    found = materialize(_matches(_distinct_stretches(fresh, listed).join(calm, "hash", "left_semi")))
    listed.destroy()
    settled = equal.union(found)
    if not crowded.isEmpty():
        listed = _bitmap(crowded)
        stretches = _distinct_stretches(fresh, listed).join(crowded, "hash")
        settled = settled.union(materialize(_crowded_matches(stretches, crowd)))
        listed.destroy()
    matched = (
        places.select("doc_id", "at", "digest")
        .join(settled, "digest")
        .select("doc_id", "at", F.explode("matches").alias("m"))
        .where(F.col("m.doc") < F.col("doc_id"))
        .select("doc_id", F.col("at") + F.col("m.first"), F.col("at") + F.col("m.last") + WINDOW)
    )
    spans = (
        copied.select("doc_id", F.col("at").alias("start"), (F.col("at") + F.col("size")).alias("end"))
        .union(matched)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    return _cut(texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document in ``documents`` without the repeats of earlier ones."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
