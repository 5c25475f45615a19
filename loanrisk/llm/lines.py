"""Removal of repeated lines across a corpus, lines that differ by one edit included.

Equal lines meet through their hash. An edit replaces, adds or takes away one word, or one
character in a short line. For each place where this may have happened a line emits the hash
of what stands before and after it (its deletion neighbourhood); two lines are one edit apart
exactly when they have such a hash in common. All lines that share one are one edit apart from
each other, so each needs only the earliest of them, no pairs are formed, and each match is
checked on the line itself.

One edit leaves the start or the end of a line as it is. Only lines that share such a part with
another line emit hashes, and only for the places outside that part, which loses nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.session import checkpoint_root
from loanrisk.sources.staging import Workspace, staged
from loanrisk.sources.tables import read_table

#: In shorter lines the edit is one character: one word of so few makes a different statement.
WORDS_FOR_EDITS = 8
#: Doublings that reach every place of the longest line that a string can hold.
DOUBLINGS = 31
#: Places that lie between the first lines of two neighbouring ids in the order of lines.
PLACES = 1 << 31
#: Bits of the map that spares texts without wanted lines an exchange.
SCREEN_BITS = 1 << 24
LINE = ["one", "two"]
PARTS = ["start", "end", "start_of_shorter", "end_of_shorter"]


def part_size(n: Column) -> Column:
    """Size of the start and the end that a line of `n` items compares.

    It is nearly half of the line, and the same for a few neighbouring `n`, so that most lines
    find those with one item less by the same two parts.
    """
    step = F.call_function("shiftleft", F.lit(1), F.greatest(F.lit(0), F.floor(F.log2(n)).cast("int") - 2))
    return F.floor((n - n % step) / 2).cast("int")


def with_parts(lines: DataFrame) -> DataFrame:
    """Add hashes of each `line`'s start and end, and of those that lines with one item less compare if they differ."""
    long = F.col("words") >= WORDS_FOR_EDITS
    lines = lines.withColumn("words", F.length("line") - F.length(F.replace("line", F.lit(" "))) + 1)
    lines = lines.withColumn("n", F.when(long, F.col("words")).otherwise(F.length("line")))
    lines = lines.withColumns({"own": part_size(F.col("n")), "shorter": part_size(F.greatest(F.col("n") - 1, F.lit(1)))})

    def ends(n: str) -> list[Column]:
        start, end = (F.call_function("substring_index", "line", F.lit(" "), i) for i in (F.col(n), -F.col(n)))
        start, end = F.when(long, start).otherwise(F.left("line", n)), F.when(long, end).otherwise(F.right("line", n))
        return [F.xxhash64(F.lit(0), n, start), F.xxhash64(F.lit(1), n, end)]

    hashes = ends("own") + [F.when(F.col("own") != F.col("shorter"), part) for part in ends("shorter")]
    return lines.withColumns(dict(zip(PARTS, hashes)))


def neighbourhoods(lines: DataFrame) -> DataFrame:
    """For each line (`first`) a `key` for every place where it may differ from another one.

    `lines` has `items`, the line's words or characters, their number `n`, whether they are
    `short` lines' characters, and whether the line shares its `start` or `end` with others. What
    stands before the place is hashed with its distance from the start, what stands behind
    it with that from the end. A digit of a short line never counts as the edit.
    """
    lines = lines.withColumn("behind", F.transform("items", lambda w, i: F.xxhash64(w, i - F.col("n"))))
    # Exchanging one kind of hash for the other, item by item, leads from place to place.
    exchange = F.zip_with(F.transform("items", lambda w, i: F.xxhash64(w, i)), "behind", lambda a, b: a.bitwiseXOR(b))
    all_behind = F.aggregate("behind", F.lit(0).cast("long"), lambda total, b: total.bitwiseXOR(b))
    lines = lines.withColumn("around", running_xor(F.concat(F.array(all_behind), exchange), F.col("n")))
    least, most = part_size(F.greatest(F.col("n") - 1, F.lit(1))), part_size(F.col("n"))
    places = F.sequence(F.when(F.col("end"), 0).otherwise(least), F.when(F.col("start"), F.col("n")).otherwise(most))

    def keys(i: Column) -> Column:
        around, item = F.get("around", i), F.get("items", i)
        without = F.xxhash64(around.bitwiseXOR(F.get("behind", i)), F.col("n"), i)
        counts = (i < F.col("n")) & ~(F.col("short") & item.between("0", "9"))
        return F.array(F.xxhash64(around, F.col("n") + 1, i), F.when(counts, without))

    return lines.select("first", F.explode(F.flatten(F.transform(places, keys))).alias("key")).where("key IS NOT NULL")


def running_xor(values: Column, n: Column) -> Column:
    """Each value combined with all before it, in as many passes as `n` has binary digits."""
    steps = F.filter(F.array(*[F.lit(1 << k) for k in range(DOUBLINGS)]), lambda step: step <= n)
    return F.aggregate(
        steps,
        values,
        lambda all, step: F.transform(all, lambda x, i: F.when(i >= step, x.bitwiseXOR(F.get(all, i - step))).otherwise(x)),
    )


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether two arrays are equal but for one item replaced, added or missing."""
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    same = F.zip_with(F.slice(a, F.lit(1), shorter), F.slice(b, F.lit(1), shorter), lambda x, y: x == y)
    start = F.array_position(same, F.lit(False)).cast("int")
    start = F.when(start == 0, shorter + 1).otherwise(start)  # the first place that differs
    rest = longer - start
    return (longer - shorter <= 1) & (
        (rest <= 0)
        | (
            F.slice(a, F.size(a) - rest + 1, F.greatest(rest, F.lit(0)))
            == F.slice(b, F.size(b) - rest + 1, F.greatest(rest, F.lit(0)))
        )
    )


def items_of(line: Column, short: Column) -> Column:
    return F.when(short, F.split(line, "")).otherwise(F.split(line, " "))


def line_order(id: Column, place: Column) -> Column:
    """One number for a line's id and place, in their order; NULL ids come first. Unlike a pair, it is aggregated without sorting."""
    return id.cast("decimal(20,0)") * F.lit(PLACES).cast("decimal(10,0)") + place


def screened(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts whose `id` is wanted, and few others: a bit map of fixed size tells them apart without an exchange."""
    bit = F.pmod(F.xxhash64("id"), F.lit(SCREEN_BITS))
    word, place = F.shiftright(bit, 6).alias("word"), bit.bitwiseAND(63).cast("int")
    bits = wanted.groupBy(word).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place)).alias("bits"))
    return texts.select("*", word).join(F.broadcast(bits), "word").where(F.getbit("bits", place) == 1).select(*texts.columns)


def near_earlier(texts: DataFrame, distinct: DataFrame, work: Workspace) -> DataFrame:
    """The distinct lines (`one`, `two`) that are one edit away from an earlier line."""
    keyed = distinct.select("first", "one", F.posexplode(F.array(*PARTS)).alias("part", "half")).where("half IS NOT NULL")
    shared = keyed.groupBy("half").agg((F.min("one") != F.max("one")).alias("shared")).where("shared")
    wanted = keyed.join(shared.select("half"), "half", "left_semi").groupBy("first", "one")
    wanted = wanted.agg(F.bool_or(F.col("part") % 2 == 0).alias("start"), F.bool_or(F.col("part") % 2 == 1).alias("end"))
    wanted = wanted.withColumn("place", F.pmod("first", F.lit(PLACES)).cast("int"))
    # Never NULL, so that no check for it is worked out before the rows are grouped.
    own = F.coalesce(F.expr(f"(first - place) div {PLACES}"), F.lit(0)).alias("id")
    places = wanted.groupBy(own).agg(F.collect_list(F.struct("first", "place", "one", "start", "end")).alias("places"))
    places = work.keep(places, "places-of-lines")
    found = screened(texts, places).join(places, "id").select(F.explode("places").alias("at"), F.split("text", "\n").alias("lines"))
    found = found.select("at.*", F.get("lines", F.col("at.place")).alias("line"))
    found = found.where(F.xxhash64("line") == F.col("one")).dropDuplicates(["first"])  # rows may share an id
    short = F.size(F.split("line", " ")) < WORDS_FOR_EDITS
    found = work.keep(found.select("first", "line", "start", "end", short.alias("short")), "lines-sharing-a-part")

    items = found.withColumn("items", items_of(F.col("line"), F.col("short"))).withColumn("n", F.size("items"))
    emitted = neighbourhoods(items)
    earliest = emitted.groupBy("key").agg(F.min("first").alias("before"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = emitted.join(earliest.drop("n"), "key").where("before < first").select("first", "before").distinct()
    line = found.select("first", "line", "short")
    pairs = pairs.join(line, "first").join(line.toDF("before", "other", "other_short"), "before").where("short = other_short")
    near = pairs.where(one_edit_apart(items_of(F.col("line"), F.col("short")), items_of(F.col("other"), F.col("short"))))
    near = work.keep(near.select("first").distinct(), "near-lines")
    return distinct.join(near, "first", "left_semi").select(*LINE)


def drop_repeated_lines(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Remove from each `text` every line that occurs earlier in the corpus.

    Earlier means in a row with a smaller id, a whole number (NULL first), or further up in the same
    text. A line also goes when an earlier one differs from it by one edit: a word replaced, added or
    missing if both have at least eight words, a character other than a digit if both have fewer.

    Blank lines stay. Every row stays, with its other columns; a text whose lines all occurred
    before becomes empty, and NULL texts stay NULL. `n_removed` counts the lines removed and
    replaces a column of this name. Equal lines at the same place of rows that share an id count
    as one line, so repeated rows lose nothing to each other.
    """
    checkpoint_root(df.sparkSession)
    own = F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))).alias("id")
    texts = df.select(own, "text").where("text IS NOT NULL")
    lines = texts.select("id", F.posexplode(F.split("text", "\n")).alias("place", "line")).where(F.trim("line") != "")
    names = [F.xxhash64("line").alias("one"), F.xxhash64(F.lit(1), "line").alias("two")]
    distinct = with_parts(lines).select(line_order(F.col("id"), F.col("place")).alias("at"), *names, *PARTS).groupBy(*LINE)
    distinct = distinct.agg(F.min("at").alias("first"), *[F.min(c).alias(c) for c in PARTS], F.count(F.lit(1)).alias("n"))
    with Workspace(df.sparkSession) as work:
        distinct = work.keep(distinct, "distinct-lines")
        near = near_earlier(texts, distinct, work).withColumn("near", F.lit(True))
        going = distinct.select(*LINE, "first", "n").join(near, LINE, "left").where("n > 1 OR near")
        removed = lines.select("id", "place", *names).join(going, LINE).where(
            F.col("near") | (line_order(F.col("id"), F.col("place")) != F.col("first"))
        )
        removed = removed.groupBy("id").agg(F.collect_set(line_mark(F.col("place"), F.col("one"))).alias("marks"))
        # Written before the rows are exchanged, so that disk never holds both them and what found these lines.
        removed = staged(removed, "removed-lines")

    # The row travels in one column, whatever the names of its columns are.
    others = [c for c in df.columns if c != "n_removed"]
    rows = df.select(own, F.struct(*others).alias("row")).join(removed, "id", "left")
    rows = rows.withColumn("lines", F.when(F.col("marks").isNotNull(), F.split("row.text", "\n")))
    left = F.array_except(F.transform("lines", lambda line, i: line_mark(i, F.xxhash64(line))), "marks")
    rows = rows.withColumn("left", left)
    kept = F.transform("left", lambda mark: F.get("lines", F.shiftright(mark, 32).cast("int")))
    text = F.when(F.col("marks").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return rows.select(
        *[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in others],
        F.coalesce(F.size("lines") - F.size("left"), F.lit(0)).alias("n_removed"),
    )


def line_mark(place: Column, hashed: Column) -> Column:
    """A line's place and half of its hash in one number."""
    return F.call_function("shiftleft", place.cast("long"), F.lit(32)).bitwiseOR(hashed.bitwiseAND(F.lit(0xFFFFFFFF)))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that occur earlier in the corpus."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
