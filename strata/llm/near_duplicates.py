"""Near-duplicate documents by a Hamming join of MinHash signatures.

A document's signature holds a few bits of each of ``CHUNKS * CHUNK_VALUES``
minimum hashes of its word shingles.  The signature is split into chunks.  Two
signatures that differ in at most ``MAX_DISTANCE`` values must, by the
pigeonhole principle, differ in at most one value of some chunk, so each chunk
is indexed once for every single value left out.  All pairs within that
distance therefore share a key, and documents of similarity 0.8 lie within it
or share a key anyway with a probability above 0.99999.

Documents that share a key are compared on their full shingle sets, never on
signatures alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.staging import staged, staged_ids
from strata.llm.text_arrays import blocks, constants, mixed, shingles, sorted_runs, utf8

CHUNKS = 8
CHUNK_VALUES = 4
CHUNK_ERRORS = 1
MAX_DISTANCE = CHUNKS * (CHUNK_ERRORS + 1) - 1
KEYS = CHUNKS * CHUNK_VALUES

# What one task compares at a time: members of a bucket, and their shingles.
SIDE_MEMBERS = 2000
SIDE_SHINGLES = 1_000_000
VOCABULARY = 4096


def near_duplicate_groups(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents linked by the Jaccard similarity of their ``words``-word shingle sets.

    Two documents are linked when 100 * |intersection| >= percent * |union|.
    Words are separated by ASCII white space and compared with A-Z
    lower-cased.  A document with fewer words has its whole word sequence as
    its only shingle; a null or blank text has none and is linked with nothing.

    Returns one row per document: the id column, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, its own included)
    and ``kept`` (true for that smallest id).  Rows that repeat an id are kept.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = staged(texts.mapInArrow(_signer(words), "id long, n_shingles long, low long, high long, signature binary"), "signatures")

    # Documents with the same set form one class, named by its smallest id.
    classes = signed.where("n_shingles > 0").groupBy("low", "high").agg(
        F.min("id").alias("class_id"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature")
    )
    classes = staged(classes, "classes")
    members = _bucket_members(classes)
    compared = texts.join(staged_ids(members.select(F.col("class_id").alias("id"))), "id", "left_semi")
    compared = staged(compared.dropDuplicates(["id"]), "compared")

    # First each bucket's most connected member is compared with the others.
    # That joins nearly every group of copies; the second pass compares all
    # members of a bucket that are still apart.
    links = staged(_star_links(members, compared, words, percent), "confirmed")
    found = connected_components(links)
    rest = _links_across(members, compared, found, words, percent)
    found = connected_components(links.unionByName(rest))

    named = classes.select("low", "high", "class_id").join(found.withColumnRenamed("id", "class_id"), "class_id", "left")
    named = named.select("low", "high", F.coalesce("component_id", "class_id").alias("component_id"))
    out = signed.select("id", "n_shingles", "low", "high").join(named, ["low", "high"], "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept"))


def drop_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, all columns as they are."""
    groups = near_duplicate_groups(documents, id_col, text_col, words, percent)
    dropped = groups.where(~F.col("kept")).select(F.col(id_col).alias("_dropped_id")).distinct()
    return documents.join(dropped, documents[id_col] == dropped["_dropped_id"], "left_anti")


def _signer(words: int):
    seeds = constants(KEYS, seed=3)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for a, b in blocks(offsets):
                sets, ends = shingles(data, offsets[a : b + 1], words)
                sizes = np.diff(ends)
                full = np.flatnonzero(sizes)
                at = ends[:-1][full]
                low, high = np.zeros((2, b - a), np.uint64)
                signature = np.zeros((b - a, KEYS), np.uint16)
                if len(full):
                    low[full] = np.add.reduceat(mixed(sets), at)
                    high[full] = np.add.reduceat(mixed(sets ^ seeds[0]), at)
                    for k, seed in enumerate(seeds):
                        signature[full, k] = mixed(np.minimum.reduceat((sets ^ seed) * seed, at)).astype(np.uint16)
                yield pa.record_batch(
                    [
                        batch.column("id").slice(a, b - a),
                        pa.array(sizes),
                        pa.array(low.view(np.int64)),
                        pa.array(high.view(np.int64)),
                        pa.array([row.tobytes() for row in signature], pa.binary()),
                    ],
                    names=["id", "n_shingles", "low", "high", "signature"],
                )

    return sign


def _index_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A key for every chunk and value of it that is left out."""
    factors = constants(CHUNK_VALUES, seed=4)
    for batch in batches:
        signatures = b"".join(batch.column("signature").to_pylist())
        values = np.frombuffer(signatures, dtype=np.uint16).reshape(-1, KEYS).astype(np.uint64) + np.uint64(1)
        keys = np.zeros((len(values), KEYS), np.uint64)
        for k in range(KEYS):
            chunk, left_out = divmod(k, CHUNK_VALUES)
            for i in range(CHUNK_VALUES):
                if i != left_out:
                    keys[:, k] += values[:, chunk * CHUNK_VALUES + i] * factors[i]
            keys[:, k] = mixed(keys[:, k] + np.uint64(k << 32))
        ids, sizes = (np.repeat(batch.column(c).to_numpy(), KEYS) for c in ("class_id", "n"))
        yield pa.record_batch([pa.array(keys.ravel().view(np.int64)), pa.array(ids), pa.array(sizes)], names=["key", "class_id", "n"])


def _bucket_members(classes: DataFrame) -> DataFrame:
    """Classes by index key, where a key has more than one; keys with the same classes count once."""
    keys = classes.select("class_id", "n", "signature").mapInArrow(_index_keys, "key long, class_id long, n long")
    buckets = keys.groupBy("key").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("class_id")).alias("content"))
    buckets = buckets.where("members > 1").groupBy("members", "content").agg(F.min("key").alias("key"))
    return staged(keys.join(buckets.drop("content"), "key"), "buckets")


def _shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    data, offsets = utf8(texts)
    sets: list[np.ndarray] = []
    for a, b in blocks(offsets):
        values, ends = shingles(data, offsets[a : b + 1], words)
        sets += [values[ends[k] : ends[k + 1]] for k in range(b - a)]
    return sets


def _star_links(members: DataFrame, compared: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between each bucket's members and the one that shares most keys with others."""
    weight = members.groupBy("class_id").agg(F.sum("members").alias("weight"))
    centre = members.join(weight, "class_id").groupBy("key").agg(F.max(F.struct("weight", (-F.col("class_id")).alias("minus"))).alias("top"))
    centre = centre.select("key", (-F.col("top.minus")).alias("centre"))
    pairs = members.join(centre, "key").where("class_id != centre")
    pairs = pairs.select(F.least("class_id", "centre").alias("a"), F.greatest("class_id", "centre").alias("b")).distinct()
    both = pairs.join(compared.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(compared.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")

    def sets_of(ids: np.ndarray, texts: pa.Array) -> list[np.ndarray]:
        """The shingles of each row, worked out once for rows with the same id."""
        _, first, place = np.unique(ids, return_index=True, return_inverse=True)
        own = _shingle_sets(texts.take(pa.array(first)), words)
        return [own[k] for k in place]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                a, b = batch.column("a").to_numpy(), batch.column("b").to_numpy()
                rows = zip(sets_of(a, batch.column("text_a")), sets_of(b, batch.column("text_b")), strict=True)
                keep = np.array([_similar(x, y, percent) for x, y in rows], bool)
                yield pa.record_batch([pa.array(a[keep]), pa.array(b[keep])], names=["a", "b"])

    return both.select("a", "text_a", "b", "text_b").mapInArrow(compare, "a long, b long")


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def _links_across(members: DataFrame, compared: DataFrame, found: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that join components of ``found``, among all pairs that share a bucket.

    Large buckets are dealt in squares of a bounded size.
    """
    placed = members.join(found.withColumnRenamed("id", "class_id"), "class_id", "left")
    placed = placed.withColumn("label", F.coalesce("component_id", "class_id"))
    apart = placed.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.sum("n").alias("shingles"))
    apart = apart.where("low != high").select("key", "shingles")
    parts = F.greatest(F.ceil(F.col("members") / SIDE_MEMBERS), F.ceil(F.col("shingles") / SIDE_SHINGLES)).cast("int")
    rows = placed.join(apart, "key").withColumn("parts", parts)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("class_id"), "parts").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.withColumns({"i": F.least("part", "other"), "j": F.greatest("part", "other")})
    rows = rows.join(compared.withColumnRenamed("id", "class_id"), "class_id")
    rows = rows.select("key", "i", "j", "part", "class_id", "label", "text")
    rows = rows.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for square in sorted_runs(batches, ("key", "i", "j")):
            ids, labels, part = (square.column(c).to_numpy() for c in ("class_id", "label", "part"))
            sets = _shingle_sets(square.column("text").combine_chunks(), words)
            i, j = square.column("i")[0].as_py(), square.column("j")[0].as_py()
            left, right = np.flatnonzero(part == i), np.flatnonzero(part == j)
            pairs = _joining_pairs(sets, labels, left, right, percent)
            if pairs:
                x, y = ids[np.array(pairs)].T
                yield pa.record_batch([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], names=["a", "b"])

    return rows.mapInArrow(find, "a long, b long").distinct()


def _joining_pairs(sets: list[np.ndarray], labels: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Similar pairs that join different labels, none of them implied by the ones before."""
    parent = {k: k for k in labels.tolist()}

    def root(label: int) -> int:
        while parent[label] != label:
            parent[label] = label = parent[parent[label]]
        return label

    if len(left) * len(right) <= 64:
        similar = ((a, b) for a in left for b in right if labels[a] != labels[b] and _similar(sets[a], sets[b], percent))
    else:
        sizes = np.array([len(x) for x in sets])
        shared = _shared_counts(sets, left, right)
        close = 100 * shared >= percent * (sizes[left][:, None] + sizes[right] - shared)
        close &= labels[left][:, None] != labels[right]
        similar = ((left[a], right[b]) for a, b in zip(*np.nonzero(close), strict=True))
    pairs = []
    for a, b in similar:
        x, y = root(int(labels[a])), root(int(labels[b]))
        if x != y:
            parent[x] = y
            pairs.append((a, b))
    return pairs


def _shared_counts(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of every left with every right set, as products of membership matrices."""
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, code, count = np.unique(values, return_inverse=True, return_counts=True)
    common = count[code] > 1
    code, owner = np.unique(code[common], return_inverse=True)[1], owner[common]
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(code[-1]) + 1 if len(code) else 0, VOCABULARY):
        a, b = np.searchsorted(code, [start, start + VOCABULARY])
        member = np.zeros((len(sets), VOCABULARY), np.float32)
        member[owner[a:b], code[a:b] - start] = 1
        shared += member[left] @ member[right].T
    return shared.astype(np.int64)
