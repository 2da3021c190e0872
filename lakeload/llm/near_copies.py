"""Near copies: a similarity join on word shingles through a MinHash LSH forest.

Texts with the same set of shingles form a *class* and are compared once.  Each class enters
every tree of the forest under its own order of hash values.  Sorting a tree's entries makes
it a prefix trie: entries that share long prefixes lie next to each other.  Matches are taken
from the longest shared prefix down, to the length at which the forest finds pairs at the
threshold with the target recall.  Each candidate pair is then verified on its whole sets.
In a crowded subtree an entry first meets only its neighbours; whatever they leave in
different groups is then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.arrays import blocks, flat_bytes, mix, word_hashes, word_starts
from lakeload.llm.passages import grams
from lakeload.session import fresh_dir, work_root

SHINGLE = 5
TREES = 32
DEPTH = 10
#: Entries of a subtree that each entry is compared with first, in the order of the tree.
NEIGHBOURS = 4
#: Sets that a task compares with as many others at a time.
BLOCK_ROWS = 256

_PLAIN = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256)], np.uint8)


def shortest_prefix(similarity: float, recall: float) -> int:
    """The longest prefix at which ``TREES`` trees still find a pair of this similarity often enough."""
    for length in range(DEPTH, 1, -1):
        if 1 - (1 - similarity ** length) ** TREES >= recall:
            return length
    return 1


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text and their bounds.

    Words are compared in lower case without ASCII punctuation.  A text of one to four words
    is one shingle; a text without words has none.
    """
    data = _PLAIN[data]
    first, after = word_starts(data, offsets)
    words = word_hashes(data, first, after)
    bounds = np.searchsorted(first, offsets)
    counts = np.diff(bounds)
    whole = grams(words, (SHINGLE,))[0]
    of = np.repeat(np.arange(len(counts)), counts)[:len(whole)]
    fits = np.arange(len(whole)) + SHINGLE <= bounds[of + 1]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    single = [mix((words[bounds[i]:bounds[i + 1]] * np.arange(3, 2 * n + 3, 2, dtype=np.uint64)).sum(keepdims=True))[0]
              for i, n in zip(short.tolist(), counts[short].tolist(), strict=True)]
    values = np.concatenate([mix(whole[fits]), np.array(single, np.uint64)])
    of = np.concatenate([of[fits], short])
    order = np.lexsort((values, of))
    values, of = values[order], of[order]
    new = np.concatenate([[True], (values[1:] != values[:-1]) | (of[1:] != of[:-1])])[:len(values)]
    return values[new], np.searchsorted(of[new], np.arange(len(counts) + 1))


def _sketch(length: int):
    rng = np.random.default_rng(11)
    factors = rng.integers(1, 2**63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_bytes(batch.column(1))
            for low, high in blocks(offsets, 1 << 20):
                sets, bounds = shingle_sets(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
                rows = np.flatnonzero(np.diff(bounds))
                if not len(rows):
                    continue
                starts = bounds[rows]
                least = np.stack([np.minimum.reduceat(sets * f, starts) for f in factors])
                least = (least >> np.uint64(32)).reshape(TREES, DEPTH, len(rows))
                prefix = np.zeros((TREES, len(rows)), np.uint64)
                for level in range(length):
                    prefix = mix(prefix + least[:, level] + np.uint64(level))
                rest = np.zeros_like(prefix)
                for level in range(length, length + 2):
                    rest = (rest << np.uint64(31)) | (least[:, level % DEPTH] >> np.uint64(1))
                content = mix(np.add.reduceat(mix(sets + np.uint64(5)), starts) + np.diff(bounds)[rows].astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[low:high].take(pa.array(rows)), pa.array(content.view(np.int64)),
                     _lists(prefix), _lists(rest)], names=["doc_id", "content", "prefixes", "rests"])
    return run


def _lists(values: np.ndarray) -> pa.Array:
    rows = values.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * TREES),
                                    pa.array(np.ascontiguousarray(values.T).view(np.int64).ravel()))


def _marks(ids: DataFrame, most: int = 1 << 28) -> np.ndarray:
    """A bit for the hash of each id, 16 bits an id and at most ``most`` in all.

    Documents whose bit is unset are surely not among the ids, so their text need not move.
    """
    size = min(most, max(1 << 10, 1 << (16 * ids.count()).bit_length()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(size))
    words = (ids.select(place.alias("place"))
             .selectExpr("shiftright(place, 6) AS word", "shiftleft(1L, CAST(place & 63 AS INT)) AS bit")
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    marks = np.zeros(size >> 6, np.int64)
    marks[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return marks


def _sets(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Shingle sets of the documents among ``ids``, and of a few others."""
    marks = texts.sparkSession.sparkContext.broadcast(_marks(ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(2).to_numpy() & ((len(marks.value) << 6) - 1)
            batch = batch.filter(pa.array((marks.value[place >> 6] >> (place & 63)) & 1 == 1))
            data, offsets = flat_bytes(batch.column(1))
            for low, high in blocks(offsets, 1 << 20):
                sets, bounds = shingle_sets(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
                each = [sets[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[low:high], pa.array(each, pa.binary())],
                                                 names=["doc_id", "shingles"])

    return (texts.filter("doc_id IS NOT NULL").withColumn("place", F.xxhash64("doc_id"))
            .mapInArrow(run, "doc_id long, shingles binary"))


def _verify(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(batch.num_rows)
            for i, (a, b) in enumerate(zip(batch.column(2), batch.column(3), strict=True)):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                if min(len(a), len(b)) >= similarity * max(len(a), len(b)):
                    both = np.sort(np.concatenate([a, b]))
                    common = int((both[1:] == both[:-1]).sum())
                    found[i] = common / (len(both) - common)
            keep = pa.array(found >= similarity)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(keep), batch.column(1).filter(keep), pa.array(found).filter(keep)],
                names=["a", "b", "similarity"])
    return run


def components(links: DataFrame) -> DataFrame:
    """The smallest id (``root``) that each linked id reaches: ``doc_id``, ``root``.

    Each round points every id at the smallest root among its neighbours' and then at that
    root's own root, so long chains shrink fast.  Rounds are cut by checkpoints.
    """
    work_root(links.sparkSession)
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    roots = both.groupBy(F.col("a").alias("doc_id")).agg(F.min(F.least("a", "b")).alias("root")).checkpoint()
    while True:
        seen = both.join(roots.select(F.col("doc_id").alias("b"), "root"), "b").groupBy(
            F.col("a").alias("doc_id")).agg(F.min("root").alias("near"))
        # A root learns of the smallest root next to any id that points at it.
        offers = roots.join(seen, "doc_id").select(F.col("root").alias("doc_id"), "near").unionByName(seen)
        best = offers.groupBy("doc_id").agg(F.min("near").alias("near"))
        moved = roots.join(best, "doc_id").select("doc_id", F.least("root", "near").alias("root"))
        jump = moved.select(F.col("doc_id").alias("root"), F.col("root").alias("next"))
        after = moved.join(jump, "root").select("doc_id", F.least("root", "next").alias("root")).checkpoint()
        settled = after.join(roots.withColumnRenamed("root", "was"), "doc_id").filter("root <> was").isEmpty()
        roots = after
        if settled:
            return roots


def _linked(sets: list[np.ndarray], similarity: float, asked: int) -> np.ndarray:
    """Whether each of the first ``asked`` sets is similar enough to each of all sets."""
    size = np.array([len(x) for x in sets])
    member = np.repeat(np.arange(len(sets)), size)
    shared, code = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(code, kind="stable")
    member, code = member[order], code[order]
    common = np.zeros((asked, len(sets)), np.float32)
    for low in range(0, len(shared), 1 << 13):
        a, b = np.searchsorted(code, [low, low + (1 << 13)])
        has = np.zeros((len(sets), min(1 << 13, len(shared) - low)), np.float32)
        has[member[a:b], code[a:b] - low] = 1
        common += has[:asked] @ has.T
    return common >= similarity * (size[:asked, None] + size - common)


def _count_links(similarity: float):
    """Links of each class within one cell: pairs inside a block, or between two blocks."""
    schema = pa.schema([("leader", pa.int64()), ("n_links", pa.int64())])

    def run(rows: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, np.uint64) for x in rows.column("shingles").to_pylist()]
        block = rows.column("block").to_numpy()
        linked = _linked(sets, similarity, len(sets))
        apart = rows.column("i")[0].as_py() != rows.column("j")[0].as_py()
        linked &= (block[:, None] != block) if apart else ~np.eye(len(sets), dtype=bool)
        return pa.table([rows.column("leader"), pa.array(linked.sum(axis=1))], schema=schema)
    return run


def _join_groups(similarity: float):
    """Pairs of groups that a link between two classes of one cell joins."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(rows: pa.Table) -> pa.Table:
        asked = int(np.count_nonzero(rows.column("asked").to_numpy()))
        if not 0 < asked < rows.num_rows:
            return schema.empty_table()
        rows = rows.sort_by([("asked", "descending")])
        root = rows.column("root").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in rows.column("shingles").to_pylist()]
        one, other = np.nonzero(_linked(sets, similarity, asked) & (root[:asked, None] != root))
        pairs = np.unique(np.sort(np.stack([root[one], root[other]]), axis=0), axis=1)
        return pa.table([pairs[0], pairs[1]], schema=schema)
    return run


def joined_groups(crowded: DataFrame, members: DataFrame, sets: DataFrame, similarity: float,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``members`` (``leader``, ``root``) after comparing what each crowded subtree holds of different groups.

    ``crowded`` has the entries (``doc_id``, ``tree``, ``prefixes``) of subtrees in which not
    every two classes were compared.  Classes of one group need no more comparing, so those
    outside a subtree's largest group meet all its entries, in blocks.  A subtree of a single
    group, as large groups of near copies mostly make, costs nothing.
    """
    subtree = ["tree", "prefixes"]
    rooted = (crowded.join(members.withColumnRenamed("leader", "doc_id"), "doc_id", "left")
              .withColumn("root", F.coalesce("root", "doc_id")))
    mixed = (rooted.groupBy(*subtree, "root").agg(F.count("*").alias("n")).groupBy(*subtree)
             .agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("size"), F.count("*").alias("groups"))
             .filter("groups > 1")
             .select(*subtree, F.col("main.root").alias("main"), F.ceil(F.col("size") / block_rows).alias("blocks"),
                     F.ceil((F.col("size") - F.col("main.n")) / block_rows).alias("asked_blocks")))
    rows = rooted.join(mixed, subtree)

    def dealt(table: DataFrame, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("doc_id"), F.col(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_blocks) - 1)))
                .select(*subtree, "i", "j", "doc_id", "root", F.lit(own == "i").alias("asked")))

    cells = (dealt(rows.filter("root <> main"), "i", "asked_blocks", "j", "blocks")
             .unionByName(dealt(rows, "j", "blocks", "i", "asked_blocks")))
    pairs = (cells.join(sets, "doc_id").groupBy(*subtree, "i", "j")
             .applyInArrow(_join_groups(similarity), "a long, b long").distinct())
    pairs = _stored(pairs, "joined-groups")
    if pairs.isEmpty():
        return members
    top = components(pairs)
    alone = top.withColumnRenamed("doc_id", "leader").join(members, "leader", "left_anti")
    return (members.join(top.select(F.col("doc_id").alias("root"), F.col("root").alias("top")), "root", "left")
            .select("leader", F.coalesce("top", "root").alias("root")).unionByName(alone))


def link_counts(members: DataFrame, sets: DataFrame, similarity: float, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """How many classes of its group each class is linked to: ``leader``, ``n_links``.

    ``members`` has ``leader`` and ``root``.  A large group is cut into blocks, and every two
    blocks meet in a cell of their own, so no task holds a group and no pair becomes a row.
    """
    blocks_of = (members.groupBy("root").agg(F.count("*").alias("size")).filter("size > 1")
                 .select("root", F.ceil(F.col("size") / block_rows).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("leader"), F.col("blocks")).cast("int")
    cells = (members.join(blocks_of, "root").withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}))
    return (cells.join(sets.select(F.col("doc_id").alias("leader"), "shingles"), "leader")
            .select("root", "i", "j", "leader", "block", "shingles").groupBy("root", "i", "j")
            .applyInArrow(_count_links(similarity), "leader long, n_links long")
            .groupBy("leader").agg(F.sum("n_links").alias("n_links")))


def near_copies(docs: DataFrame, similarity: float = 0.8, recall: float = 0.99) -> DataFrame:
    """Groups of near copies: one row per document.

    Returns ``doc_id``; ``group_id``, the smallest id of all documents that links connect it
    to; ``n_copies``, other documents with the same shingles; and ``n_links``, how many different
    texts (by their shingles) of its group it is linked to.  Two documents are linked if their sets of five-word
    shingles have a Jaccard similarity of at least ``similarity``; such a pair is found with a
    chance of at least ``recall``.  A text without words is in a group of its own.  Only ``doc_id`` and
    ``text`` of ``docs`` are read; a repeated id counts as one document.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    path = fresh_dir(spark, "text-sketches")
    (texts.filter("text IS NOT NULL").mapInArrow(
        _sketch(shortest_prefix(similarity, recall)),
        "doc_id long, content long, prefixes array<long>, rests array<long>").write.parquet(path))
    sketches = spark.read.parquet(path)
    classes = sketches.groupBy("content").agg(F.min("doc_id").alias("leader"), F.count_distinct("doc_id").alias("size"))
    entries = (sketches.join(classes.select(F.col("leader").alias("doc_id")), "doc_id", "left_semi")
               .select("doc_id", F.posexplode(F.arrays_zip("prefixes", "rests")).alias("tree", "entry"))
               .select("doc_id", "tree", "entry.prefixes", "entry.rests"))
    subtree = Window.partitionBy("prefixes", "tree")
    trie = subtree.orderBy("rests", "doc_id")
    shared = _stored(entries.select("doc_id", "tree", "prefixes", F.count("*").over(subtree).alias("size"), F.array(
        *[F.lead("doc_id", i).over(trie) for i in range(1, NEIGHBOURS + 1)]).alias("others")).filter("size > 1"), "subtrees")
    pairs = (shared.select("doc_id", F.explode("others").alias("other"))
             .filter("other <> doc_id")
             .select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct())
    pairs = _stored(pairs, "candidate-pairs")
    asked = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = _stored(_sets(texts, asked), "shingle-sets")
    links = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a")
             .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
             .select("a", "b", "of_a", "of_b")
             .mapInArrow(_verify(similarity), "a long, b long, similarity double")
             .dropDuplicates(["a", "b"]))
    links = _stored(links, "near-copy-links")
    crowded = shared.filter(F.col("size") > NEIGHBOURS + 1).select("doc_id", "tree", "prefixes")
    own_sets = sets.dropDuplicates(["doc_id"])
    members = joined_groups(crowded, components(links).withColumnRenamed("doc_id", "leader"), own_sets, similarity)
    groups = (classes.join(members, "leader", "left")
              .join(link_counts(members, own_sets, similarity), "leader", "left")
              .select("content", F.coalesce("root", "leader").alias("group_id"),
                      (F.col("size") - 1).alias("n_copies"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
    of_each = sketches.select("doc_id", "content").join(groups, "content").drop("content")
    return (texts.select("doc_id").distinct().join(of_each.dropDuplicates(["doc_id"]), "doc_id", "left")
            .select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"),
                    F.coalesce("n_copies", F.lit(0)).alias("n_copies"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
