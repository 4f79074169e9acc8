"""Fuzzy duplicate lines by MinHash, in DataFrame functions only.

A line is the set of its five-character shingles, taken at every position.
Sixteen least hashes stand for the set, and keys are made of four of them each.
Lines with a key in common are candidates, full sets decide, and connected
lines form one component of which the first line stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.components import connected_components
from farelens.llm.marks import with_mark
from farelens.llm.storage import stored

WIDTH = 5
"""Characters of a shingle."""
MINIMA = 16
_FOUR = range(4)
KEYS = (
    [[4 * row + column for column in _FOUR] for row in _FOUR]
    + [[4 * row + column for row in _FOUR] for column in _FOUR]
    + [[4 * row + (row + column) % 4 for row in _FOUR] for column in _FOUR]
)
"""Rows, columns and diagonals of the minima in a square: of lines with similarity 0.8, 98 % have a key in common."""
ENOUGH = 6 * MINIMA
"""So many of a line's smallest hashes contain the least one of nearly every sixteenth of the range."""


SPREAD = 4
"""Pairs with so many equal minima fewer than expected are still compared in full: over two standard deviations."""
PRINT = 8
"""Words of 64 bits in the print of a set."""
CROWD = 4
LEADERS = 16
"""In groups of more than ``CROWD`` lines, each line first meets up to ``LEADERS`` others."""


def _wide(line: Column) -> Column:
    """Two bytes for each character, so that the place of a shingle is known without reading up to it."""
    return F.encode(F.lower(line), "UTF-16BE")


def _count(wide: Column) -> Column:
    return F.greatest(F.lit(1), F.shiftright(F.length(wide), 1) - (WIDTH - 1))


def _hash(wide: Column, at: Column) -> Column:
    return F.xxhash64(F.substring(wide, at * 2 - 1, F.lit(2 * WIDTH)))


def _shingles(line: Column) -> Column:
    """The set of shingle hashes of a line; a shorter line is one shingle."""
    # counting in bytes leaves no arithmetic to the function called for each shingle
    starts = lambda wide: F.sequence(F.lit(1), _count(wide) * 2, F.lit(2))
    hashes = lambda wide: F.transform(starts(wide), lambda byte: F.xxhash64(F.substring(wide, byte, F.lit(2 * WIDTH))))
    return F.array_distinct(F.flatten(F.transform(F.array(_wide(line)), hashes)))


def _keyed(filled: DataFrame) -> DataFrame:
    """Return ``line_id``, an array of ``keys`` and a ``sketch``, four bits of each minimum, for every distinct line.

    The first four bits of a hash name a sixteenth of the range; each minimum
    prefers another sixteenth and goes on to the next ones where that is empty.
    Large hashes are left out before the minima are taken, except an eighth of
    all and those of the first places, so lines that repeat few shingles have some.
    """
    rows = filled.select("line_id", _wide(F.col("line")).alias("wide")).withColumn("places", _count(F.col("wide")))
    share = F.greatest(F.lit(1 / 8), F.least(F.lit(1.0), F.lit(float(ENOUGH)) / F.col("places")))
    rows = rows.withColumn("below", (share * F.lit(float(1 << 60))).cast("long"))
    places = rows.select("line_id", "wide", "below", F.explode(F.sequence(F.lit(1), "places")).alias("at"))
    hashes = places.select("line_id", "below", "at", _hash(F.col("wide"), F.col("at")).alias("hash"))
    small = (F.col("hash").bitwiseAND(F.lit((1 << 60) - 1)) < F.col("below")) | (F.col("at") <= ENOUGH)
    minima = [F.min(F.col("hash").bitwiseXOR(F.lit((part - MINIMA // 2) << 60))).alias(f"least_{part}") for part in range(MINIMA)]
    signed = hashes.where(small).groupBy("line_id").agg(*minima)
    keys = F.array(*(F.xxhash64(F.lit(number), *(f"least_{part}" for part in key)) for number, key in enumerate(KEYS)))
    bits = [F.shiftleft(F.col(f"least_{part}").bitwiseAND(F.lit(15)), 4 * part) for part in range(MINIMA)]
    return signed.select("line_id", keys.alias("keys"), reduce(Column.bitwiseOR, bits).alias("sketch"))


def _alike(left: Column, right: Column, percent: int) -> Column:
    """Whether enough minima of two sketches are equal for lines that are ``percent`` % similar."""
    other = left.bitwiseXOR(right)
    other = reduce(Column.bitwiseOR, (F.shiftrightunsigned(other, bit) for bit in range(4)))
    unequal = F.bit_count(other.bitwiseAND(F.lit(0x1111111111111111)))
    return unequal * 100 <= MINIMA * (100 - percent) + 100 * SPREAD


def _texts(filled: DataFrame, ids: DataFrame) -> DataFrame:
    """One row ``line_id, line`` for each of ``ids``."""
    texts = with_mark(filled.select("line_id", "line"), ids, "line_id", "marked").where("marked").drop("marked")
    return stored(texts.dropDuplicates(["line_id"]).join(ids, "line_id", "left_semi"))


def _prints(texts: DataFrame) -> DataFrame:
    """Return ``line_id``, the ``size`` of its full set and its print, ``word_0`` and so on.

    Each shingle turns one bit over, so two prints differ in no more bits than
    there are shingles in only one of the sets.
    """
    sets = texts.select("line_id", _shingles(F.col("line")).alias("set"))
    hashes = sets.select("line_id", F.explode("set").alias("hash"))
    word, bit = F.col("hash").bitwiseAND(F.lit(PRINT - 1)), F.shiftrightunsigned("hash", 58).cast("int")
    hashes = hashes.select("line_id", word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit"))
    words = [F.bit_xor(F.when(F.col("word") == k, F.col("bit")).otherwise(F.lit(0).cast("long"))).alias(f"word_{k}") for k in range(PRINT)]
    return hashes.groupBy("line_id").agg(F.count("*").alias("size"), *words)


def _may_be_similar(left: str, right: str, percent: int) -> Column:
    """Whether two prints, columns with these endings, allow for sets that are ``percent`` % similar.

    No similar pair fails the test: it follows from the sizes how many
    shingles at most are in only one of the sets.
    """
    a, b = F.col(f"size{left}"), F.col(f"size{right}")
    unequal = reduce(Column.__add__, (F.bit_count(F.col(f"word_{k}{left}").bitwiseXOR(F.col(f"word_{k}{right}"))) for k in range(PRINT)))
    return (F.least(a, b) * 100 >= F.greatest(a, b) * percent) & (unequal * (100 + percent) <= (a + b) * (100 - percent))


def _links(pairs: DataFrame, filled: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) of lines whose full sets are at least ``percent`` % similar."""
    return _similar(pairs, _texts(filled, pairs.select(F.col("a").alias("line_id")).union(pairs.select("b")).distinct()), percent)


def _similar(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Compare the full sets of pairs of lines whose ``texts`` are at hand."""
    left = texts.select(F.col("line_id").alias("a"), F.col("line").alias("left"))
    right = texts.select(F.col("line_id").alias("b"), F.col("line").alias("right"))
    sets = pairs.join(left, "a").join(right, "b").select("a", "b", _shingles(F.col("left")).alias("left"), _shingles(F.col("right")).alias("right"))
    compared = sets.select("a", "b", F.size(F.array_intersect("left", "right")).alias("common"), (F.size("left") + F.size("right")).alias("total"))
    similar = F.lit(100) * F.col("common") >= F.lit(percent) * (F.col("total") - F.col("common"))
    # the exchange keeps the sets from being built twice, once to count the rows and once to store them
    return stored(compared.where(similar).select("a", "b").distinct())


def _sides(rows: DataFrame) -> list[DataFrame]:
    """The rows twice, their columns but ``key`` ending in _a and in _b."""
    return [rows.select("key", *(F.col(x).alias(x + end) for x in rows.columns if x != "key")) for end in ("_a", "_b")]


def _placed(members: DataFrame, links: DataFrame) -> DataFrame:
    """Set the ``component`` of every line, itself where it has no link."""
    found = connected_components(links).withColumnRenamed("id", "line_id")
    return members.drop("component").join(found, "line_id", "left").withColumn("component", F.coalesce("component", "line_id"))


def _with_leaders(members: DataFrame) -> DataFrame:
    """Pairs of lines in groups of more than ``CROWD``: each line with up to ``LEADERS`` of its group."""
    groups = members.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("lines"))
    crowds = members.join(groups.where(f"least <> most and lines > {CROWD}").select("key"), "key", "left_semi")
    chosen = crowds.groupBy("key", F.pmod("line_id", F.lit(LEADERS)).alias("seat")).agg(F.min("line_id").alias("line_id"))
    left, right = _sides(crowds)[0], _sides(crowds.join(chosen.select("key", "line_id"), ["key", "line_id"], "left_semi"))[1]
    return left.join(right, "key")


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    return rows.withColumn("line", F.trim("line")).withColumn("line_id", F.xxhash64("line"))


def duplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """Return ``doc_id, line_no, line_id, component_id, kept`` for every line of every text.

    Lines end at a newline and are compared without outer spaces and without
    regard to case.  Lines whose shingle sets are at least ``percent`` %
    similar are linked; ``component_id`` is the smallest ``line_id`` reachable.
    Of each component the line with the smallest ``doc_id`` and ``line_no`` is
    ``kept``, repeated rows included; a row without an id comes last.  Empty
    lines are always kept.  Null texts have no lines.  Other columns are
    ignored.

    ``line_id`` is a 64-bit hash of the line.  Of lines that share a key, each
    is first compared with two, which unites most groups of copies, and in large
    groups with some more; then all that are still in different components are
    compared with each other.
    Pairs whose sketches have too few equal minima are not compared in full,
    nor are those of the second kind whose prints rule them out.
    """
    lines = _lines(docs, id_col, text_col)
    filled = lines.where("line <> ''")
    keyed = stored(_keyed(filled)).select("line_id", "sketch", F.explode("keys").alias("key"))
    shared = stored(keyed.groupBy("key").agg(F.count("*").alias("lines")).where("lines > 1"))
    members = with_mark(keyed, shared.select("key"), "key", "marked").where("marked").drop("marked")
    members = stored(members.join(shared.select("key"), "key"))
    ends = members.groupBy("key").agg(F.min("line_id").alias("low"), F.max("line_id").alias("high"))
    ends = members.join(ends, "key").where("line_id = low or line_id = high").select("key", F.col("line_id").alias("other"), F.col("sketch").alias("its"))
    near = members.join(ends, "key").where((F.col("line_id") != F.col("other")) & _alike(F.col("sketch"), F.col("its"), percent))
    pairs = stored(near.select(F.least("line_id", "other").alias("a"), F.greatest("line_id", "other").alias("b")).distinct())
    links = _links(pairs, filled, percent)

    members = _placed(members, links)
    apart = members.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("lines"))
    members = stored(members.join(apart.where("least <> most and lines > 2").select("key"), "key"))
    near = (F.col("component_a") != F.col("component_b")) & _alike(F.col("sketch_a"), F.col("sketch_b"), percent)
    left, right = _sides(members)
    # prints are made for lines that have a partner at all, and each line is listed once however many it has
    members = left.join(right.withColumnRenamed("key", "key_b"), (F.col("key") == F.col("key_b")) & near, "left_semi")
    members = stored(members.toDF("key", *(x.removesuffix("_a") for x in members.columns[1:])))
    texts = _texts(filled, members.select("line_id").distinct())
    members = stored(members.join(_prints(texts), "line_id"))
    near = near & _may_be_similar("_a", "_b", percent)
    met = _with_leaders(members).where(near).select(F.least("line_id_a", "line_id_b").alias("a"), F.greatest("line_id_a", "line_id_b").alias("b"))
    met = stored(met.distinct().join(pairs, ["a", "b"], "left_anti"))
    pairs, links = pairs.union(met), links.union(_similar(met, texts, percent))
    members = stored(_placed(members, links))
    left, right = _sides(members)
    open_pairs = left.join(right, "key").where(near & (F.col("line_id_a") < F.col("line_id_b"))).select(F.col("line_id_a").alias("a"), F.col("line_id_b").alias("b"))
    open_pairs = stored(open_pairs.distinct().join(pairs, ["a", "b"], "left_anti"))
    links = links.union(_links(open_pairs, texts, percent))

    found = connected_components(links).select(F.col("id").alias("line_id"), F.col("component").alias("component_id"))
    placed = lines.select("doc_id", "line_no", "line_id", (F.col("line") == "").alias("empty")).join(found, "line_id", "left")
    placed = placed.withColumn("component_id", F.coalesce("component_id", "line_id"))
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "line_no")
    first = placed.where("not empty").groupBy("component_id").agg(F.min(place).alias("first"))
    return placed.join(first, "component_id", "left").select(
        "doc_id", "line_no", "line_id", "component_id", (F.col("empty") | (place == F.col("first"))).alias("kept")
    )
