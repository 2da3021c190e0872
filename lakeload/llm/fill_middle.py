"""Fill-in-middle examples: a text is cut at two unit ends and its middle moves to the back.

Units are lines.  A task reads the UTF-8 bytes of a whole batch eight at a time, as words of
64 bits: plain arithmetic marks every line feed of a word at once, counted bits add up to the
number of lines before each word, and a binary search over those sums finds the word that
holds a wanted line end.  Only the three numbers of each text come back; the texts are cut
and put together again by Spark's own string functions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.arrays import flat_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_ONES = np.uint64(0x0101010101010101)
_LOW7 = np.uint64(0x7F7F7F7F7F7F7F7F)
_ONE, _EIGHT = np.uint64(1), np.uint64(8)


class Marks:
    """Marked bytes of a text, one bit each at the top of its byte, with their running count."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` bytes are marked."""
        word, inside = at >> 3, (at & 7).astype(np.uint64) * _EIGHT
        below = (_ONE << inside) - _ONE
        return self.before[word] + np.bitwise_count(self.words[np.minimum(word, len(self.words) - 1)] & below)

    def select(self, nth: np.ndarray) -> np.ndarray:
        """The place of the ``nth`` marked byte, counted from 1."""
        word = np.searchsorted(self.before, nth) - 1
        bits, left = self.words[word], nth - self.before[word]
        for turn in range(1, 8):
            bits = np.where(left > turn, bits & (bits - _ONE), bits)
        lowest = bits & (~bits + _ONE)
        return word * 8 + (np.bitwise_count(lowest - _ONE) >> 3)


def _as_words(data: np.ndarray) -> np.ndarray:
    return np.concatenate([data, np.zeros(8 - len(data) % 8, np.uint8)]).view("<u8")


def line_ends(words: np.ndarray) -> np.ndarray:
    """Marks the bytes that are line feeds; no carry leaves a byte, so each mark is exact."""
    other = words ^ (_ONES * np.uint64(10))
    return ~(((other & _LOW7) + _LOW7) | other | _LOW7)


def character_starts(words: np.ndarray) -> np.ndarray:
    """Marks the first byte of each character: all but those of the form 10xxxxxx."""
    return (~words | (words << _ONE)) & (_ONES << np.uint64(7))


def cuts(data: np.ndarray, offsets: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Lines of each text, and the characters before its first cut and between both.

    ``first`` and ``second`` are draws; text ``i`` of ``n`` lines is cut after ``draw % (n + 1)``
    lines, the smaller number first.
    """
    words = _as_words(data)
    ends, starts = Marks(line_ends(words)), Marks(character_starts(words))
    low, high = offsets[:-1], offsets[1:]
    before = ends.rank(low)
    fed = ends.rank(high) - before
    open_end = (high > low) & (data[np.maximum(high - 1, 0)] != 10) if len(data) else np.zeros(len(low), bool)
    lines = fed + open_end
    places = []
    for count in np.sort(np.stack([first % (lines + 1), second % (lines + 1)]), axis=0):
        inner = (count > 0) & (count <= fed)
        place = np.where(count > fed, high, low)
        place[inner] = ends.select(before[inner] + count[inner]) + 1
        places.append(starts.rank(place))
    return lines, places[0] - starts.rank(low), places[1] - places[0]


def _cut_texts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    found = cuts(*flat_bytes(texts), first.to_numpy(), second.to_numpy())
    return pa.StructArray.from_arrays(map(pa.array, found), ["n", "prefix_chars", "middle_chars"])


def draw(seed: int, nth: int, key: str = "doc_id") -> Column:
    """The ``nth`` of eight random 32-bit numbers that belong to a row's key, from 0."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * nth + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Rearranges each whole text for learning to fill gaps.

    Returns ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``.  Of all texts ``percent`` in a hundred are rearranged, and ``suffix_first`` in a
    hundred of those as ``spm``: suffix, prefix, middle; the others as ``psm``: prefix, suffix,
    middle.  Each part follows its mark, and any part may be empty.  The rest are ``plain`` and
    stay as they are, as do empty texts and those that hold a mark already; their two counts
    are null.  A null text counts as empty.  All draws depend on ``seed`` and ``doc_id`` alone,
    so rows that repeat an id are cut by the same draws, and rows without one share theirs.
    """
    text = F.coalesce("text", F.lit(""))
    cut = F.arrow_udf(_cut_texts, "n long, prefix_chars long, middle_chars long")
    rows = docs.select("doc_id", text.alias("text"), cut(text, draw(seed, 0), draw(seed, 1)).alias("cut"))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("text") == "") | marked | (draw(seed, 2) % 100 >= percent)
    form = F.when(plain, "plain").when(draw(seed, 3) % 100 < suffix_first, "spm").otherwise("psm")
    shaped = rows.select("doc_id", "text", "cut.n", form.alias("form"), *[
        F.when(~plain, F.col(f"cut.{x}")).alias(x) for x in ("prefix_chars", "middle_chars")])
    one, two = F.col("prefix_chars").cast("int"), F.col("middle_chars").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), one))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", one + 1, two))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", one + two + 1, F.length("text")))
    output = (F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
              .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("text")))
    return shaped.select("doc_id", "n", "form", "prefix_chars", "middle_chars", output.alias("output"))


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text, from a rearranged one and its form."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    return (F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(output)))
