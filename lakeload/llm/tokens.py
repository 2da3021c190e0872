"""Byte-level BPE over a table of distinct words.

Spark splits texts into words.  Blocks of documents are stored as a list of their different
words and, for each place, the number of its word in that list.  The lists of all blocks meet
by ranges of word hashes, so that each distinct word of the corpus is encoded once.  Its ids go
back to the lists, and from there to every place by position: words move once a block, not once
a place, and the places stay where they are stored.
Decoding joins each id to its piece; pieces are as few as the vocabulary, so every task has them.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lakeload.llm.arrays import binary_array, blocks, flat_bytes
from lakeload.session import fresh_dir

# The word pattern of byte-level BPE vocabularies; (?U) makes \s mean all Unicode white space.
WORDS = (r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def tokenizer_text(path: str) -> str:
    """The JSON text of a byte-level BPE tokenizer file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


#: Words in a block of documents; a longer document is a block of its own.
BLOCK_WORDS = 1 << 23
#: Words, counted once a block, that are encoded together; a larger corpus has more such parts.
PART_WORDS = 1 << 19
#: Documents whose ids are put together at a time.
_ROWS = 1000


@lru_cache(maxsize=2)
def _tokenizer(text: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    from tokenizers import Tokenizer
    found = Tokenizer.from_str(text)
    found.no_truncation()
    found.no_padding()
    return found


@lru_cache(maxsize=2)
def _pieces(text: str) -> pa.Array:
    """The bytes of each id."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = dict(zip(map(chr, printable), printable, strict=True))
    hidden = [b for b in range(256) if b not in set(printable)]
    shown |= {chr(256 + i): b for i, b in enumerate(hidden)}
    spec = json.loads(text)
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    table = [b""] * (max(ids.values()) + 1)
    for piece, i in ids.items():
        known = all(c in shown for c in piece)
        table[i] = bytes(shown[c] for c in piece) if known else piece.encode()
    return pa.array(table, pa.binary())


def _ids_of(encoder, words: pa.Array) -> pa.Array:
    """The ids of each word; the encoder's own results are large, so few are held at a time."""
    ends, ids = [np.zeros(1, np.int64)], []
    for low in range(0, len(words), 4096):
        coded = [e.ids for e in encoder.encode_batch_fast(words[low:low + 4096].to_pylist(), add_special_tokens=False)]
        ends.append(ends[-1][-1] + np.cumsum([len(x) for x in coded]))
        ids.append(np.fromiter(chain.from_iterable(coded), np.int32))
    return pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)),
                                    pa.array(np.concatenate([np.empty(0, np.int32), *ids])))


def _words(specials: list[str]) -> Column:
    """The words of ``text``; a special token is a word of its own."""
    text = F.coalesce("text", F.lit(""))
    plain = F.regexp_extract_all(text, F.lit(WORDS), F.lit(0))
    if not specials:
        return plain
    pattern = "|".join(re.escape(s) for s in sorted(specials, key=len, reverse=True))
    between = F.split(text, pattern, -1)
    marks = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    mixed = F.flatten(F.transform(between, lambda part, i: F.concat(
        F.regexp_extract_all(part, F.lit(WORDS), F.lit(0)),
        F.when(i < F.size(marks), F.array(F.get(marks, i))).otherwise(F.array().cast("array<string>")))))
    return F.when(text.rlike(pattern), mixed).otherwise(plain)


def _hashes(words: pa.Array) -> np.ndarray:
    return hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def _to_blocks(kind: pa.DataType):
    """Rows of whole documents: their different words by hash, and which of them stands at each place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, words = batch.column(0), batch.column(1)
            ends = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            for low, high in blocks(ends, BLOCK_WORDS):
                table = words[low:high].flatten().dictionary_encode()
                order = np.argsort(_hashes(table.dictionary))
                rank = np.empty(len(order), np.int32)
                rank[order] = np.arange(len(order), dtype=np.int32)
                places = table.indices.to_numpy(zero_copy_only=False).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [_one_list(ids[low:high].cast(kind)), _one_list(pa.array(ends[low:high + 1] - ends[low])),
                     _packed(places), _one_list(pa.array(rank)),
                     pa.array([len(order)], pa.int64()), _one_list(table.dictionary.take(pa.array(order)))],
                    names=["doc_ids", "ends", "places", "ranks", "n_words", "words"])
    return run


def _packed(places: np.ndarray) -> pa.Array:
    """Numbers by order of first use are mostly small: their high bytes, put together, take next to no space."""
    planes = np.ascontiguousarray(places.view(np.uint8).reshape(-1, 4).T)
    return pa.array([pa.compress(planes, "zstd", asbytes=True)], pa.binary())


def _unpacked(places: pa.BinaryScalar, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(places.as_buffer(), count * 4, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view(np.int32).ravel()


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _deal(parts: int):
    """The words of each block, cut into ``parts`` ranges of hashes; ``first`` is the number of a range's first word."""
    bounds = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words in zip(batch.column(0), batch.column(1), strict=True):
                cuts = np.concatenate([[0], np.searchsorted(_hashes(words.values), bounds), [len(words.values)]])
                used = np.flatnonzero(np.diff(cuts))
                ends = np.append(cuts[used], cuts[-1]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used), pa.array([block.as_py()] * len(used), pa.int64()), pa.array(ends[:-1]),
                     pa.ListArray.from_arrays(pa.array(ends), words.values)], names=["part", "block", "first", "words"])
    return run


def _encode_words(tokenizer: Broadcast):
    """Encodes each different word of one part once, for all blocks that have it."""
    def run(part: pa.Table) -> pa.Table:
        words = part.column("words").combine_chunks()
        table = words.flatten().dictionary_encode()
        ids = _ids_of(_tokenizer(tokenizer.value), table.dictionary).take(table.indices)
        counts = ids.value_lengths().to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int32)
        return pa.table({
            "of_block": part.column("block"), "first": part.column("first"),
            "counts": pa.ListArray.from_arrays(pa.array(ends), pa.array(counts)),
            "ids": pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(counts)])[ends].astype(np.int32)), ids.flatten())})
    return run


def _put_back(kind: pa.DataType, then=None):
    """The ids of each document of one block, from the ids of the block's words."""
    def run(block: pa.Table, words: pa.Table) -> pa.Table:
        ends = block.column("ends")[0].values.to_numpy()
        places = block.column("ranks")[0].values.to_numpy()[_unpacked(block.column("places")[0], int(ends[-1]))]
        words = words.sort_by("first").combine_chunks()
        ids_of = pa.array([], pa.list_(pa.int32()))
        if words.num_rows:
            counts = words.column("counts").combine_chunks().flatten().to_numpy()
            ids_of = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)),
                                              words.column("ids").combine_chunks().flatten())
        doc_ids = block.column("doc_ids")[0].values.cast(kind)
        parts = []
        for low in range(0, len(doc_ids), _ROWS):
            cut = ends[low:low + _ROWS + 1]
            ids = ids_of.take(pa.array(places[cut[0]:cut[-1]]))
            counts = ids.value_lengths().to_numpy(zero_copy_only=False)
            offsets = np.concatenate([[0], np.cumsum(counts)])[cut - cut[0]].astype(np.int32)
            parts.append(pa.RecordBatch.from_arrays(
                [doc_ids[low:low + _ROWS], pa.ListArray.from_arrays(pa.array(offsets), ids.flatten())],
                names=["doc_id", "ids"]))
        return pa.Table.from_batches(then(parts) if then else parts)
    return run


def _decoding(tokenizer: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(tokenizer.value)
        for batch in batches:
            ids = batch.column(1)
            data, ends = flat_bytes(pieces.take(ids.flatten()))
            counts = pc.fill_null(ids.value_lengths(), 0).to_numpy()
            text = binary_array(data, ends[np.concatenate([[0], np.cumsum(counts)])])
            try:
                text = text.cast(pa.string())
            except pa.ArrowInvalid:
                text = pa.array([t.decode("utf-8", "replace") for t in text.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, text], names=["doc_id", "ids", "text"])
    return run


def _encoded(docs: DataFrame, tokenizer: str, columns: str, then=None) -> DataFrame:
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType
    specials = [t["content"] for t in json.loads(tokenizer)["added_tokens"]]
    path = fresh_dir(spark, "word-places")
    name = path.rsplit("/", 1)[1].replace("-", "_")
    (docs.select("doc_id", _words(specials).alias("words"))
     .mapInArrow(_to_blocks(to_arrow_type(kind)),
                 f"doc_ids array<{kind.simpleString()}>, ends array<long>, places binary, "
                 "ranks array<int>, n_words long, words array<string>")
     .withColumn("block", F.monotonically_increasing_id())
     .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").format("parquet")
     .option("compression", "zstd").option("path", path).saveAsTable(name))
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay, and the frame still knows their buckets
    parts = (stored.agg(F.sum("n_words")).first()[0] or 0) // PART_WORDS + 1
    coded = (stored.select("block", "words")
             .mapInArrow(_deal(parts), "part long, block long, first int, words array<string>")
             .groupBy("part").applyInArrow(_encode_words(spark.sparkContext.broadcast(tokenizer)),
                                           "of_block long, first int, counts array<int>, ids array<int>"))
    return (stored.select("block", "doc_ids", "ends", "places", "ranks").groupBy("block").cogroup(coded.groupBy("of_block"))
            .applyInArrow(_put_back(to_arrow_type(kind), then), f"doc_id {kind.simpleString()}, {columns}"))


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of each whole text: ``doc_id``, ``ids``.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer.  Its special tokens are
    recognised inside texts and none are added.  A null or empty text has no ids.  Rows are
    judged each by its own text, also without an id or with a shared one.
    """
    return _encoded(docs, tokenizer, "ids array<int>")


def decode(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """Texts of token ids: ``doc_id``, ``ids``, ``text``; bytes that are no UTF-8 become U+FFFD."""
    shared = tokens.sparkSession.sparkContext.broadcast(tokenizer)
    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(_decoding(shared), f"doc_id {kind}, ids array<int>, text string")


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """:func:`encode` and then :func:`decode`, in one Python worker a task instead of two."""
    return _encoded(docs, tokenizer, "ids array<int>, text string",
                    _decoding(docs.sparkSession.sparkContext.broadcast(tokenizer)))
