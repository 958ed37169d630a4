"""Removing byte passages that already occur earlier in a corpus.

Works like building a suffix array by bucket refinement, but only as deep as
the passage length and only where buckets hold more than one string.  Strings
start in buckets by their first bytes; the bucket of a longer string follows
from the buckets of its head and of a later offset, and these numbers are used
again to double the length until it reaches the passage length.

Not every start is sorted.  Equal passages have the same smallest bucket
number among the short strings inside them, so neighbouring starts with the
same smallest number form one region, and whole regions are sorted by it.
Regions alone in their bucket are done, unless they hold a passage twice, as
short periods do.  Regions that equal an earlier one are repeats.  The few
others are refined down to single starts on their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged
from strata.llm.text_arrays import constants, mixed, utf8

GRAM = 24
SLICE = 1 << 19

# Buckets with more regions than this are dealt by single passages.
BUCKET_REGIONS = 20_000

_LATER = constants(2, seed=11)


def drop_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier.

    Texts are UTF-8 bytes; a null is an empty text.  Earlier means in a row
    with a smaller id, or before it in the same row.  Strings overlap freely,
    never cross rows, and are judged on the input, not on what is left.
    Shorter texts lose nothing.  Ids are unique, except that fully equal rows
    count as one document and get the same result.

    Returns one row per document: the id column, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept_sha256`` (lowercase hex) and
    ``kept`` (the remaining bytes).
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    regions = texts.mapInArrow(_regions(length), "bucket long, content long, id long, start long, starts int, periodic boolean")
    regions = regions.repartition("bucket").sortWithinPartitions("bucket", "content", "id", "start")
    sorted_out = staged(regions.mapInArrow(_compare_regions, "bucket long, id long, start long, starts int, repeated boolean"), "regions")

    unclear = sorted_out.where("NOT repeated")
    crowded = unclear.groupBy("bucket").count().where(F.col("count") > BUCKET_REGIONS).select("bucket", F.lit(True).alias("crowded"))
    unclear = unclear.join(crowded, "bucket", "left")
    per_text = unclear.groupBy("id").agg(F.collect_list(F.struct("bucket", "start", "starts", "crowded")).alias("unclear"))
    passages = texts.join(per_text, "id").mapInArrow(_cut_regions(length), "bucket long, id long, start long, passage binary").distinct()
    passages = passages.repartition("bucket").sortWithinPartitions("bucket", "id", "start")
    refined = passages.mapInArrow(_compare_starts(length), "id long, start long, starts int")

    repeats = sorted_out.where("repeated").select("id", "start", "starts").unionByName(refined)
    repeats = repeats.groupBy("id").agg(F.collect_list(F.struct("start", "starts")).alias("repeats"))
    columns = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return texts.join(repeats, "id", "left").mapInArrow(_remove(length), columns).withColumnRenamed("id", id_col)


def _refined(head: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Bucket numbers of longer strings from those of their head and of a later offset."""
    x = head * _LATER[0]
    x += (later ^ (later >> np.uint64(29))) * _LATER[1]
    x ^= x >> np.uint64(32)
    return x


def bucket_numbers(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the ``GRAM``-byte and the ``length``-byte string that start at each byte.

    ``length`` is at least twice ``GRAM``.
    """
    x = data.astype(np.uint64)
    for width in (1, 2, 4):
        x = x[:-width] | (x[width:] << np.uint64(8 * width))
    eight = mixed(x)
    grams = _refined(_refined(eight[:-16], eight[8:-8]), eight[16:])
    x, known = grams, GRAM
    while known < length:
        step = min(known, length - known)
        x = _refined(x[:-step], x[step:])
        known += step
    return grams, x


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _regions(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            ids = batch.column("id").to_numpy()
            for low in range(int(offsets[0]), int(offsets[-1]) - length + 1, SLICE):
                grams, passages = bucket_numbers(data[low : min(low + SLICE + length - 1, int(offsets[-1]))], length)
                buckets = window_minima(grams, length - GRAM + 1)
                first = np.ones(len(buckets), bool)
                np.not_equal(buckets[1:], buckets[:-1], out=first[1:])
                inner = offsets[(offsets > low) & (offsets < low + len(buckets))] - low
                first[inner] = True
                start = np.flatnonzero(first)
                end = np.append(start[1:], len(buckets))
                if (end - start).max() > length:  # a repetitive text: cut its regions to the length
                    start = np.concatenate([np.arange(a, b, length) for a, b in zip(start, end, strict=True)])
                    end = np.append(start[1:], len(buckets))
                row = np.searchsorted(offsets, start + low, side="right") - 1
                end = np.minimum(end, offsets[row + 1] - low - length + 1)  # the text must hold the whole passage
                whole = end > start
                start, end, row = start[whole], end[whole], row[whole]
                content = _refined(passages[start], passages[end - 1] + (end - start).astype(np.uint64))
                yield pa.record_batch(
                    [
                        pa.array(buckets[start].view(np.int64)),
                        pa.array(content.view(np.int64)),
                        pa.array(ids[row]),
                        pa.array(start + low - offsets[row]),
                        pa.array((end - start).astype(np.int32)),
                        pa.array(_periodic(passages, start, end)),
                    ],
                    names=["bucket", "content", "id", "start", "starts", "periodic"],
                )

    return cut


def _periodic(passages: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether each region holds a passage twice.

    Sorts the passage numbers by region.  Their 44 upper bits do: regions that
    are marked by chance are compared in vain, but come to no harm.
    """
    starts = end - start
    region = np.repeat(np.arange(len(start)), starts)
    place = np.arange(len(region)) + np.repeat(start - (np.cumsum(starts) - starts), starts)
    keyed = np.sort((region.astype(np.uint64) << np.uint64(44)) | (passages[place] >> np.uint64(20)))
    periodic = np.zeros(len(start), bool)
    periodic[(keyed[1:][keyed[1:] == keyed[:-1]] >> np.uint64(44)).astype(np.int64)] = True
    return periodic


def _compare_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark regions that equal an earlier one, and pass on the first of each where a bucket holds several or the region repeats itself.

    Holds one region back, since the next rows tell whether its bucket has others.
    """
    names = ["bucket", "content", "id", "start", "starts", "periodic"]
    out = ["bucket", "id", "start", "starts"]
    held = np.zeros((6, 0), np.int64)  # the first region of the content seen last
    known_apart = False

    def rows(values: np.ndarray, repeated: bool) -> pa.RecordBatch:
        bucket, _, ident, start, starts, _ = values
        marks = pa.array(np.full(values.shape[1], repeated))
        return pa.record_batch([pa.array(bucket), pa.array(ident), pa.array(start), pa.array(starts.astype(np.int32)), marks], names=[*out, "repeated"])

    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in names])
        values = np.concatenate([held, values], axis=1)
        first = np.ones(values.shape[1], bool)
        first[1:] = (values[:2, 1:] != values[:2, :-1]).any(axis=0)
        heads = np.flatnonzero(first)
        source = np.repeat(heads, np.diff(np.append(heads, values.shape[1])))
        repeated = ~first & (values[2:4] != values[2:4, source]).any(axis=0)
        if repeated.any():
            yield rows(values[:, repeated], True)
        buckets = values[0, heads]
        same = np.append(buckets[1:] == buckets[:-1], False)
        apart = same | np.concatenate([[known_apart and held.shape[1] > 0], same[:-1]])
        apart |= values[5, heads] > 0
        held, known_apart = values[:, heads[-1:]], bool(apart[-1])
        if apart[:-1].any():
            yield rows(values[:, heads[:-1][apart[:-1]]], False)
    if known_apart:
        yield rows(held, False)


def _cut_regions(length: int):
    """The bytes of the regions listed for each text; of crowded buckets, each passage by itself."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for row, ident in enumerate(batch.column("id").to_pylist()):
                found: list[tuple[int, int, int, bytes]] = []
                text = data[offsets[row] : offsets[row + 1]].tobytes()
                for region in batch.column("unclear")[row].as_py():
                    bucket, start, starts = region["bucket"], region["start"], region["starts"]
                    passage = text[start : start + starts + length - 1]
                    if region["crowded"]:
                        own = bucket_numbers(np.frombuffer(passage, np.uint8), length)[1].view(np.int64).tolist()
                        found += [(own[k], ident, start + k, passage[k : k + length]) for k in range(starts)]
                    else:
                        found.append((bucket, ident, start, passage))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)]
                yield pa.record_batch(columns, names=["bucket", "id", "start", "passage"])

    return cut


def _compare_starts(length: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, np.zeros(0, np.uint64)  # passages met so far in the last bucket
        for whole in batches:
            for at in range(0, whole.num_rows, 4096):
                batch = whole.slice(at, 4096)
                bucket, ids, start = (batch.column(c).to_numpy() for c in ("bucket", "id", "start"))
                passages = batch.column("passage").cast(pa.large_binary())
                offsets = np.frombuffer(passages.buffers()[1], np.int64)[passages.offset : passages.offset + len(passages) + 1]
                data = np.frombuffer(passages.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
                numbers = bucket_numbers(data, length)[1]
                starts = np.diff(offsets) - length + 1
                row = np.repeat(np.arange(len(ids)), starts)
                place = np.arange(len(row)) - np.repeat(np.cumsum(starts) - starts, starts)
                numbers = numbers[(offsets[:-1] - offsets[0])[row] + place]
                keyed = mixed(numbers ^ mixed(bucket.view(np.uint64))[row])
                repeated = np.ones(len(keyed), bool)
                repeated[np.unique(keyed, return_index=True)[1]] = False
                if last == bucket[0]:
                    repeated |= np.isin(keyed, seen)
                else:
                    seen = seen[:0]
                if bucket[-1] != bucket[0]:
                    seen = seen[:0]
                last = bucket[-1]
                seen = np.union1d(seen, keyed[bucket[row] == last])
                found = np.flatnonzero(repeated)
                if not len(found):
                    continue
                new = np.ones(len(found), bool)
                new[1:] = (np.diff(found) != 1) | (row[found[1:]] != row[found[:-1]])
                head = np.flatnonzero(new)
                runs = np.diff(np.append(head, len(found))).astype(np.int32)
                head = found[head]
                yield pa.record_batch([pa.array(ids[row[head]]), pa.array(start[row[head]] + place[head]), pa.array(runs)], names=["id", "start", "starts"])

    return compare


def _remove(length: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            out: list[list] = [[], [], [], [], []]
            for row, repeats in enumerate(batch.column("repeats")):
                text = data[offsets[row] : offsets[row + 1]].tobytes()
                kept, end, spans, removed = [], 0, 0, 0
                for start, stop in sorted((x["start"], x["start"] + x["starts"] + length - 1) for x in repeats.as_py() or ()):
                    if start > end or not spans:
                        spans += 1
                        kept.append(text[end:start])
                        end = start
                    removed += max(0, stop - end)
                    end = max(end, stop)
                left = b"".join([*kept, text[end:]])
                for column, value in zip(out, (len(text), removed, spans, hashlib.sha256(left).hexdigest(), left), strict=True):
                    column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            arrays = [pa.array(c, k) for c, k in zip(out, kinds, strict=True)]
            yield pa.record_batch([batch.column("id"), *arrays], names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return remove
