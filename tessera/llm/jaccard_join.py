"""Link texts whose sets of word runs are nearly equal, by prefix filters under several orders.

Put the runs of two texts in one order: if the sets agree in nine parts of
ten, some run stands among the first tenth of both. The first order puts runs
that many texts hold last; texts that share an early run, and whose runs fall
into classes in nearly equal numbers, form clusters. Inside a cluster a pair
must share an early run under further orders too before its sets are compared.

Texts with equal sets count as one. No step lists all pairs of a group: each
emits only as many links as join its members.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window as W
from pyspark.sql import functions as F

from tessera.llm.anchors import MIX, word_codes, word_grams
from tessera.llm.components import smallest_reachable
from tessera.llm.texts import read, row_key, saved, whole_text

PERCENT = 90  # least similarity
OFTEN, KNOWN = 8, 1 << 20  # runs of more texts go later, by their number; at most so many are told apart, 16 MB
SHARE = np.uint64(3)  # a quarter of all runs, chosen by hash, comes before the others
CLASSES = 64  # runs are also counted by class; similar sets have nearly equal counts
BUCKET = 512  # texts that share a run are compared one by one up to here
PART_ROWS, PART_BYTES = 1024, 16 << 20  # larger clusters meet as pairs of parts
COLUMNS = 4096
MARKS = 1 << 22  # places of a filter of half a MB that spares most texts the way to the joins


def shingle_set(text: bytes, width: int = 3) -> np.ndarray:
    """Sorted hashes of a text's different word runs; A-Z count as a-z.

    Fewer words are one run, no words none.
    """
    codes = word_codes(text.lower())  # of bytes: only A-Z change
    return np.unique(word_grams(codes, min(width, len(codes)))) if len(codes) else codes


def early(size: np.ndarray | int, percent: int = PERCENT) -> np.ndarray | int:
    """How many first runs must hold one that a similar set has among its own first."""
    return size - -(-percent * size // 100) + 1


def joined(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` nodes the smallest one that the links ``a, b`` connect it to."""
    label = np.arange(size)
    while True:
        least, before = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            return label


def frequent_runs(texts: DataFrame, often: int = OFTEN) -> tuple[np.ndarray, np.ndarray]:
    """Runs of the chosen quarter that stand in most texts, sorted, and in how many."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = np.concatenate([np.empty(0, np.uint64), *(shingle_set(t.as_py()) for t in batch["text"])])
            runs, counts = np.unique(runs[runs & SHARE == 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(counts)], ["run", "n"])

    totals = texts.mapInArrow(counted, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).where(F.col("n") > often)
    top = totals.orderBy(F.desc("n"), "run").limit(KNOWN).toArrow()
    runs, counts = top["run"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(runs)
    return runs[order], counts[order]


def _first_runs(own: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A set's first runs under the common order, and in how many texts the frequent ones stand."""
    known, counts = frequent
    texts = np.zeros(len(own), np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        texts = np.where(known[at] == own, counts[at], 0)
    level = np.where(own & SHARE == 0, np.ceil(np.log2(texts + 1)), 63).astype(np.uint64)
    rank = level << np.uint64(58) | own * MIX[2] >> np.uint64(6)
    size = early(len(own))
    at = np.argpartition(rank, size - 1)[:size] if size < len(own) else slice(None)
    return own[at], texts[at]


def _hubs(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join texts over a node that stands for a run and a range of sizes, and that node to the next range."""
    run, key = rows["run"], rows["key"]
    step = np.floor(np.log(rows["size"]) / np.log(100 / PERCENT)).astype(np.int64)
    hub, following = ((run ^ (step + i) * np.int64(0x5851F42D4C957F2D)) * np.int64(0x2545F4914F6CDD1D) for i in (0, 1))
    return np.concatenate([key, hub]), np.concatenate([hub, following])


def _bucket_links(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between texts that share a run and could be similar; rows are sorted by run."""
    run, key, size, classes = (rows[name] for name in ("run", "key", "size", "classes"))
    a, b, step = [], [], 1
    here = np.arange(len(run))
    while len(here := here[here + step < len(run)]) and len(here := here[run[here] == run[here + step]]):
        other = here + step
        apart = (classes[here] - classes[other]).view(np.int8)  # counts wrap round at 256, so this is never too much
        apart = np.abs(apart.astype(np.int16)).sum(axis=1, dtype=np.int64)
        close = apart * (100 + PERCENT) <= (size[here] + size[other]) * (100 - PERCENT)
        a.append(here[close])
        b.append(other[close])
        step += 1
    if not a:
        return key[:0], key[:0]
    label = joined(np.concatenate(a), np.concatenate(b), len(run))
    own = np.flatnonzero(label != np.arange(len(run)))
    return key[own], key[label[own]]


def candidate_links(texts: DataFrame, counts: DataFrame, frequent: tuple[np.ndarray, np.ndarray], bucket: int = BUCKET) -> DataFrame:
    """Links ``a, b`` that join all sets with a similar one; nodes that are no set's key may stand between.

    Most early runs stand in one text only. So they travel alone at first; the
    ``counts`` by class (``key, classes``) join those that texts of like size share.
    """
    known = texts.sparkSession.sparkContext.broadcast(frequent)

    def first_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {_key(own): own for own in (shingle_set(text.as_py()) for text in batch["text"]) if len(own)}
            found = [_first_runs(own, known.value) for own in sets.values()]
            held = np.array([len(run) for run, _ in found], np.int64)
            rows = np.empty(held.sum(), np.dtype([("run", np.int64), ("key", np.int64), ("size", np.int64)]))
            rows["run"] = np.concatenate([np.empty(0, np.uint64), *(run for run, _ in found)]).view(np.int64)
            rows["key"] = np.repeat(np.array(list(sets), np.int64), held)
            rows["size"] = np.repeat(np.array([len(own) for own in sets.values()], np.int64), held)
            often = np.concatenate([np.empty(0, np.int64), *(met for _, met in found)]) > bucket
            links = np.unique(np.stack(_hubs(rows[often])), axis=1)
            rows = rows[~often]
            columns = [np.concatenate(c) for c in ((rows["run"], links[0]), (rows["key"], links[1]), (rows["size"], np.zeros_like(links[0])))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["run", "key", "size"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.dtype([("run", np.int64), ("key", np.int64), ("size", np.int64), ("classes", np.uint8, CLASSES)])
        held, flooded = np.empty(0, kind), None
        for batch in _with_end(batches):
            links = []
            if batch is not None:
                rows = np.empty(len(batch), kind)
                for name in ("run", "key", "size"):
                    rows[name] = batch[name].to_numpy()
                rows["classes"] = np.frombuffer(b"".join(batch["classes"].to_pylist()), np.uint8).reshape(-1, CLASSES)
                often = np.full(len(rows), flooded is not None) & (rows["run"] == flooded)
                links.append(_hubs(rows[often]))
                held = np.concatenate([held, rows[~often]])
            ready = int(np.searchsorted(held["run"], held["run"][-1])) if batch is not None and len(held) else len(held)  # the last run may go on
            now, held = held[:ready], held[ready:]
            if len(held) > bucket:
                flooded = held["run"][0]
                links.append(_hubs(held))
                held = held[:0]
            _, inverse, met = np.unique(now["run"], return_inverse=True, return_counts=True)
            crowded = met[inverse] > bucket
            links += [_hubs(now[crowded]), _bucket_links(now[~crowded])]
            a, b = (np.concatenate([link[i] for link in links]) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    by_size = W.partitionBy("run").orderBy("size")
    near = (100 * F.lag("size").over(by_size) >= PERCENT * F.col("size")) | (100 * F.col("size") >= PERCENT * F.lead("size").over(by_size))
    rows = texts.mapInArrow(first_runs, "run long, key long, size long").withColumn("near", near)
    shared = saved(rows.where("near OR size = 0").select("run", "key", "size"), "shared-runs")  # links have no size
    dealt = shared.where("size > 0").join(counts.hint("shuffle_hash"), "key").select("run", "key", "size", "classes")
    met = dealt.repartition("run").sortWithinPartitions("run").mapInArrow(linked, "a long, b long")
    return met.union(shared.where("size = 0").select("run", "key")).distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _key(own: np.ndarray) -> int:
    """Equal sets have equal keys."""
    return xxhash.xxh64_intdigest(own.tobytes()) - (1 << 63)


def _classes(own: np.ndarray) -> bytes:
    """How many runs of a set fall into each class."""
    return np.bincount((own >> np.uint64(3) & np.uint64(CLASSES - 1)).astype(int), minlength=CLASSES).astype(np.uint8).tobytes()


def _common(row: np.ndarray, column: np.ndarray, rows: int) -> np.ndarray:
    """How many columns each two rows share, from the places of a 0/1 matrix."""
    total = np.zeros((rows, rows), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        low, high = np.searchsorted(column, (begin, begin + COLUMNS))
        block = np.zeros((rows, COLUMNS if high < len(column) else int(column[-1]) + 1 - begin), np.float32)
        block[row[low:high], column[low:high] - begin] = 1
        total += block @ block.T
    return total


def similar_sets(sets: list[np.ndarray], orders: int = 2) -> list[tuple[int, int]]:
    """Places of sets to link, as few as join all that are similar.

    A pair is compared only if the sets share an early run under each order:
    rare runs first, with ties by a hash of the order's own.
    """
    size = np.array([len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    met = counts[column] > 1
    row, column = np.repeat(np.arange(len(sets)), size)[met], column[met]
    shared = np.bincount(row, minlength=len(sets))
    quota = early(size) - (size - shared)  # runs of one set alone come first under every order
    maybe = np.triu(np.ones((len(sets),) * 2, bool), 1)
    for order in range(orders):
        mixed = column.astype(np.uint64) * MIX[order] >> np.uint64(32)
        ranked = np.lexsort((mixed, counts[column], row))
        first = ranked[np.arange(len(row)) - np.repeat(np.cumsum(shared) - shared, shared) < np.repeat(quota, shared)]
        maybe &= _common(row[first], np.unique(column[first], return_inverse=True)[1], len(sets)) > 0
    open_ = np.flatnonzero(maybe.any(axis=0) | maybe.any(axis=1))
    if not len(open_):
        return []
    kept = np.isin(row, open_)
    common = _common(np.searchsorted(open_, row[kept]), np.unique(column[kept], return_inverse=True)[1], len(open_))
    both = size[open_][:, None] + size[open_]
    a, b = np.nonzero((common * (100 + PERCENT) >= both * PERCENT) & maybe[np.ix_(open_, open_)])
    label = joined(a, b, len(open_))
    return [(int(open_[i]), int(open_[j])) for i, j in enumerate(label) if i != j]


def dealt_members(members: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Where the members of each cluster meet: ``row_key, key, tiles``, from rows ``cluster, key, row_key, n_shingles``."""
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.sum(8 * F.col("n_shingles")).alias("bytes")).where("n > 1")
    parts = F.ceil(F.greatest(F.col("n") / part_rows, F.col("bytes") / PART_BYTES))
    own = F.pmod(F.xxhash64("key"), F.col("parts"))
    others = F.when(F.col("parts") > 1, F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda o: F.xxhash64("cluster", F.least(o, own), F.greatest(o, own)))).otherwise(F.array(F.xxhash64("cluster")))
    return members.join(sizes.select("cluster", parts.alias("parts")), "cluster").select("row_key", "key", others.alias("tiles"))


def verified_links(members: DataFrame) -> DataFrame:
    """Links ``a, b`` between keys of similar sets, from rows ``tile, key, packed``.

    A packed text takes a fraction of the room of its set, so texts travel and
    the sets are made anew where they are compared.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        last = None

        def links() -> pa.RecordBatch:
            keys = list(held)
            found = similar_sets(list(held.values())) if len(held) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([keys[link[i]] for link in found], pa.int64()) for i in (0, 1)], ["a", "b"])

        for batch in batches:
            for tile, key, packed in zip(batch["tile"].to_pylist(), batch["key"].to_pylist(), batch["packed"]):
                if tile != last:
                    yield links()
                    held, last = {}, tile
                held[key] = shingle_set(zlib.decompress(packed.as_py()))
        yield links()

    return members.repartition("tile").sortWithinPartitions("tile", "key").mapInArrow(compared, "a long, b long")


def similar_groups(documents: DataFrame, often: int = OFTEN, bucket: int = BUCKET, part_rows: int = PART_ROWS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``documents``.

    Rows link when their sets of three-word runs agree in 90 parts of 100 of
    what either holds; ``component_id`` is the smallest ``doc_id`` reachable.
    A missing text, or one without words, has an empty set and links with
    nothing. A row without a ``doc_id`` takes part, but only names a group
    that has no other row. The other arguments steer the work, not the result:
    from how many texts on a run goes later, and how many texts meet at once.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"), whole_text().cast("binary").alias("text"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py()) for t in batch["text"]]
            columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array([_key(s) if len(s) else None for s in sets], pa.int64()), pa.array([_classes(s) for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row_key"], *columns], ["doc_id", "row_key", "n_shingles", "key", "classes"])

    rows = saved(texts.mapInArrow(described, "doc_id long, row_key long, n_shingles long, key long, classes binary"), "shingle-sets")
    only_text = texts.select("text")
    frequent = frequent_runs(only_text, often)
    counts = rows.where("key IS NOT NULL").select("key", "classes").dropDuplicates(["key"])
    clusters = smallest_reachable(candidate_links(only_text, counts, frequent, bucket)).toDF("key", "cluster")
    one_each = rows.where("key IS NOT NULL").groupBy("key").agg(F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n_shingles"))
    searched = saved(dealt_members(one_each.join(clusters, "key"), part_rows), "clusters")

    place = F.pmod(F.xxhash64("row_key"), F.lit(MARKS)).cast("int")
    marks = np.zeros(MARKS, bool)
    marks[searched.select(place.alias("place")).distinct().toArrow()["place"].to_numpy()] = True
    known = documents.sparkSession.sparkContext.broadcast(np.packbits(marks))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.unpackbits(known.value).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(marked[batch["place"].to_numpy()]))
            yield pa.RecordBatch.from_arrays([batch["row_key"], pa.array([zlib.compress(t.as_py()) for t in batch["text"]], pa.binary())], ["row_key", "packed"])

    packed = texts.select("row_key", place.alias("place"), "text").mapInArrow(members, "row_key long, packed binary")
    own = packed.join(searched.hint("shuffle_hash"), "row_key").select(F.explode("tiles").alias("tile"), "key", "packed")
    roots = smallest_reachable(verified_links(own)).toDF("key", "root")
    grouped = rows.where("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("first")).join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    names = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "root").select("key", "component_id")
    return rows.join(named, "key", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similarity_report(spark: SparkSession, root: str) -> DataFrame:
    """Size of the set and group of every document."""
    return similar_groups(read(spark, root, "documents"))
