"""Near-duplicate documents: an exact Jaccard join on word shingles with parity sketches.

A document's sketch is a row of 64-bit words; each shingle is XORed into the word at the place
that its hash names. The number of places in which two sketches differ is at most the size of
the symmetric difference of the two sets, and a Jaccard similarity bounds that difference by a
share of the set size. In any order that all documents share, two similar documents therefore
agree in one of the first words of each (the pigeonhole principle), so joining on those words
loses no link. Sketches have as many places as the size band asks for, and only documents of
one band meet.

Words that many documents share come last in the order. Every word before the first common one
is a difference, so documents that meet late, in a passage that both quote, are told apart by the
places of that word alone (its `slack`) and never paired. What is left is screened by the Hamming
distance of short bit sketches, then by that of bit sketches as long as the sets ask for, which
a short one cannot tell apart, and compared on whole sets at last. Whole sets are so
exchanged for little more than the pairs that do link.

Equal sets have one name and are compared once. In a large group each set first meets a few others;
sets that these links put into one component need no further comparison with each other.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm import words
from loanrisk.llm.components import components
from loanrisk.llm.words import WordHashes, mixed, shingle_set
from loanrisk.sources.staging import Workspace, staged
from loanrisk.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(words)

SHINGLE = 5
#: Least similarity in hundredths.
SIMILARITY = 75
#: Share of the documents that tells which sketch words are common. This sets only their
#: order; a share, not a number, keeps groups of documents with a rarer word equally small at every size.
ORDER_SHARE = 0.1
#: Common words that are put last, and in how many sampled documents such a word occurs.
COMMON_WORDS, COMMON_IN = 500_000, 3
#: Sets under 256 shingles form one band, whose sketches have a place for every hash.
SMALL_BAND = 3
#: Binary digits by which a sketch has more places than its band's largest set has shingles.
SPARE_PLACES = 12
#: Each set is first compared with this many others before it in a group, and with the group's first.
NEIGHBOURS = 4
#: Longs of the bit sketch that screens pairs.
SKETCH_LONGS = 8
#: Sets whose copies a task recognises; a full table is emptied.
KEPT_SETS = 500_000
#: Documents whose keys or sets leave a task together, so that it never holds those of a whole batch.
DOCUMENTS_TOGETHER = 200
#: Longs of the bit map that spares most documents the second look.
SCREEN_LONGS = 1 << 20
SKETCH = ["n", *[f"s{i}" for i in range(SKETCH_LONGS)]]
#: A set in a group: its rank there, and the first set of the group with its slack.
MEMBER = np.dtype([(c, np.int64) for c in ("key", "name", "slack", "rank", "head", "room")])


def band(size: int) -> int:
    """Sizes are banded by powers of four."""
    return max(SMALL_BAND, (size.bit_length() - 1) // 2)


def sketch_words(shingles: np.ndarray, level: int) -> np.ndarray:
    """The non-empty words of the sketch of a band, each marked with the band."""
    place = shingles >> np.uint64(0 if level == SMALL_BAND else 64 - 2 * (level + 1) - SPARE_PLACES)
    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    return mixed(np.bitwise_xor.reduceat(shingles, starts) + np.uint64(level))


def join_keys(shingles: np.ndarray, similarity: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sketch words on which a set can meet every similar one, and the slack of each.

    A similar set lacks at most `size - least` of the shingles. Places that several shingles share
    can hide as many words more; sets of thousands have one or two of those, and the list is longer
    by a number that they exceed less often than 64-bit hashes collide. The slacks of two similar
    sets add up to zero at least where they meet first.
    """
    size = len(shingles)
    least = -(-size * similarity // 100)
    keys, slacks = [], []
    for level in {band(size), band(least)}:
        found = sketch_words(shingles, level)
        at = np.minimum(np.searchsorted(common, found), max(0, len(common) - 1))
        last = common[at] == found if len(common) else np.zeros(len(found), bool)
        crowded = 0 if level == SMALL_BAND else size // 64 + 8
        keys.append(found[np.lexsort((found, last))][: size - least + 1 + crowded])
        different = np.arange(len(keys[-1])) - (size - len(found))
        slacks.append((100 - similarity) * size - (100 + similarity) * different)
    return np.concatenate(keys), np.concatenate(slacks)


def parity(shingles: np.ndarray) -> np.ndarray:
    """Parity of the shingles that fall on each bit of the short sketch."""
    bits = np.bincount((shingles % np.uint64(64 * SKETCH_LONGS)).astype(np.int64), minlength=64 * SKETCH_LONGS)
    return np.packbits((bits & 1).astype(np.uint8)).view(np.int64)


def long_parity(shingles: np.ndarray) -> bytes:
    """Parity of the shingles on each of two to four bits for every shingle, at least 64."""
    bits = max(64, 1 << (2 * len(shingles)).bit_length())
    return np.packbits((np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).astype(np.uint8)).tobytes()


def parities_agree(one: bytes, two: bytes, sizes: int, similarity: int) -> bool:
    """Whether two long bit sketches allow the similarity of sets that have `sizes` shingles together.

    Each bit that differs needs a shingle that only one set has. The longer sketch is folded to the length of the other.
    """
    x, y = sorted((np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum()) * (100 + similarity) <= sizes * (100 - similarity)


def common_words(texts: DataFrame) -> np.ndarray:
    """Sketch words that occur in several documents of a sample, sorted. Copies in a batch count once."""

    def all_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            sets = [s for s in (shingle_set(hashes.of(t), SHINGLE) for t in batch["text"].unique()) if len(s)]
            if sets:
                yield pd.DataFrame({"w": np.concatenate([sketch_words(s, band(len(s))) for s in sets]).view(np.int64)})

    found = texts.sample(ORDER_SHARE, seed=7).select("text").mapInPandas(all_words, "w long").groupBy("w").count()
    found = found.where(F.col("count") >= COMMON_IN).orderBy(F.desc("count"), "w").limit(COMMON_WORDS).select("w")
    return np.sort(found.toPandas()["w"].to_numpy(np.int64).view(np.uint64))


def keyed(texts: DataFrame, similarity: int) -> DataFrame:
    """For each document a row with its `id`, the `name` of its set and the `sketch` (size first);
    for each set rows with its `name`, a `key` to join on and the `slack` there.

    Copies that one task meets give their keys once, so a set that a large part of
    all documents share is joined on by as many rows as there are tasks, not documents.
    """
    held = texts.sparkSession.sparkContext.broadcast(common_words(texts))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), set()
        for batch in batches:
            ids, texts = batch.column("id"), batch.column("text")
            for at in range(0, len(ids), DOCUMENTS_TOGETHER):
                names, sketches, found = [], [], []
                for text in texts.slice(at, DOCUMENTS_TOGETHER).to_pylist():
                    s = shingle_set(hashes.of(text), SHINGLE)
                    names.append(set_name(s))
                    sketches += [[len(s)], parity(s)]
                    if len(s) and names[-1] not in seen:
                        if len(seen) >= KEPT_SETS:
                            seen.clear()
                        seen.add(names[-1])
                        found.append((names[-1], *join_keys(s, similarity, held.value)))
                n = len(names)
                sketches = pa.array(np.concatenate(sketches).astype(np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * len(SKETCH)), sketches)
                nothing = pa.nulls(n, pa.int64())
                yield pa.RecordBatch.from_arrays([ids.slice(at, n), pa.array(names, pa.int64()), nothing, nothing, lists], columns)
                if found:
                    name = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
                    keys, slacks = (np.concatenate([f[i] for f in found]).view(np.int64) for i in (1, 2))
                    arrays = [pa.nulls(len(keys), pa.int64()), pa.array(name), pa.array(keys), pa.array(slacks)]
                    yield pa.RecordBatch.from_arrays([*arrays, pa.nulls(len(keys), lists.type)], columns)

    columns = ["id", "name", "key", "slack", "sketch"]
    return texts.mapInArrow(rows, "id long, name long, key long, slack long, sketch array<long>")


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit hash of the whole set."""
    return int(mixed(np.array([np.bitwise_xor.reduce(mixed(shingles)) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def meetings(keys: DataFrame) -> DataFrame:
    """Pairs `a` > `b` of sets that share a key and may be similar, with how many they share in a batch,
    and all members (`a`, `key`, `slack`) of groups too large to pair at once."""

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.zeros(0, MEMBER)
        for batch in batches:
            if not len(batch):
                continue
            tail, new = rows[-NEIGHBOURS - 3 :], np.zeros(len(batch), MEMBER)
            for c in batch.schema.names:
                new[c] = batch.column(c).to_numpy()
            rows, old = np.concatenate([tail, new]), len(tail)
            same_key = np.append(False, rows["key"][1:] == rows["key"][:-1])
            fresh = ~(same_key & np.append(False, rows["name"][1:] == rows["name"][:-1]))  # copies from several tasks
            rows, same_key = rows[fresh], same_key[fresh]
            place = np.arange(len(rows))
            first = np.maximum.accumulate(np.where(same_key, 0, place))
            rank, head, room = place - first, rows["name"][first], rows["slack"][first]
            if old:  # the group that the last batch left open goes on
                going = first == first[old - 1]
                rank[going] += tail["rank"][-1] - rank[old - 1]
                head[going], room[going] = tail["head"][-1], tail["room"][-1]
            rows["rank"], rows["head"], rows["room"] = rank, head, room
            # Slacks fall within a group: what does not fit the first set fits none.
            rows = rows[(rank == 0) | (rows["slack"] + room >= 0)]

            fresh = np.arange(old, len(rows))
            rank = rows["rank"][fresh]
            some = fresh[rank > 0]
            near = [(rows["name"][some], rows["head"][some])]
            for back in range(1, NEIGHBOURS + 1):
                some = fresh[rank > back]
                some = some[rows["slack"][some] + rows["slack"][some - back] >= 0]
                near.append((rows["name"][some], rows["name"][some - back]))
            one, two = (np.concatenate(x) for x in zip(*near))
            pairs = pd.DataFrame({"a": np.maximum(one, two), "b": np.minimum(one, two)}).value_counts(sort=False).reset_index(name="shared")
            # The set that makes a group large brings the earlier members along.
            turning, beyond = fresh[rank == NEIGHBOURS + 2], fresh[rank > NEIGHBOURS + 2]
            large = rows[np.concatenate([beyond, *[turning - back for back in range(NEIGHBOURS + 3)]])]
            for columns in (
                [pairs["a"], pairs["b"], pairs["shared"], None, None],
                [large["name"], None, None, large["key"], large["slack"]],
            ):
                arrays = [pa.nulls(len(columns[0]), pa.int64()) if c is None else pa.array(np.ascontiguousarray(c, np.int64)) for c in columns]
                yield pa.RecordBatch.from_arrays(arrays, ["a", "b", "shared", "key", "slack"])

    partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = keys.repartition(partitions, "key").sortWithinPartitions("key", F.desc("slack"), "name")
    return ordered.mapInArrow(pair, "a long, b long, shared long, key long, slack long")


def sketches_agree(similarity: int, left: str = "x", right: str = "y") -> Column:
    """Whether the bit sketches and sizes of two rows allow the similarity."""
    n, m = F.col(f"{left}.n"), F.col(f"{right}.n")
    differ = reduce(
        lambda a, b: a + b,
        [F.bit_count(F.col(f"{left}.s{i}").bitwiseXOR(F.col(f"{right}.s{i}"))) for i in range(SKETCH_LONGS)],
    )
    sizes = F.least(n, m) * 100 >= F.greatest(n, m) * similarity
    return sizes & (differ * (100 + similarity) <= (n + m) * (100 - similarity))


def screen(ids: DataFrame) -> np.ndarray:
    """A bit map of fixed size in which the places of all `id` are set (a Bloom filter with one hash)."""
    bit = F.pmod(F.xxhash64("id"), F.lit(64 * SCREEN_LONGS))
    words = ids.select(F.shiftright(bit, 6).alias("w"), bit.bitwiseAND(63).cast("int").alias("i")).groupBy("w")
    words = words.agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("i"))).alias("v"))
    found, out = words.toPandas(), np.zeros(SCREEN_LONGS, np.int64)
    out[found["w"].to_numpy(np.int64)] = found["v"].to_numpy(np.int64)
    return out


def whole_sets(batch: pa.RecordBatch, hashes: WordHashes) -> Iterator[pa.RecordBatch]:
    """Name, size, long bit sketch and shingles of each document's set, a few documents at a time."""
    for at in range(0, len(batch), DOCUMENTS_TOGETHER):
        part = batch.slice(at, DOCUMENTS_TOGETHER)
        sets = [shingle_set(hashes.of(t), SHINGLE) for t in part.column("text").to_pylist()]
        found = [s.view(np.uint8).reshape(-1, 8)[:, 3:].tobytes() for s in sets]
        names, sizes = pa.array(map(set_name, sets), pa.int64()), pa.array(map(len, sets), pa.int64())
        arrays = [names, sizes, pa.array(map(long_parity, sets), pa.binary()), pa.array(found, pa.binary())]
        yield pa.RecordBatch.from_arrays([part.column("id"), *arrays], ["id", "name", "size", "parity", "set"])


def verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, similarity: int, work: Workspace) -> DataFrame:
    """The pairs `a`, `b` of names whose whole shingle sets are similar enough.

    Sets are worked out again, for one document of each and only where a bit map of the ids lets it
    pass. They are written where they are made, so neither texts nor all these sets are shuffled:
    only sets of pairs that their long bit sketches let pass meet as a whole. Five bytes of each
    hash tell shingles of two texts apart.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("name")).distinct()
    wanted = work.keep(wanted.join(sets.select("name", F.col("stand").alias("id")), "name"), "wanted-sets")
    held = texts.sparkSession.sparkContext.broadcast(screen(wanted))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            bit = batch.column("bit").to_numpy()
            batch = batch.filter(pa.array((held.value[bit >> 6] >> (bit & 63)) & 1 == 1))
            yield from whole_sets(batch, hashes)

    placed = texts.where("id IS NOT NULL").withColumn("bit", F.pmod(F.xxhash64("id"), F.lit(64 * SCREEN_LONGS)))
    found = work.keep(placed.mapInArrow(read, "id long, name long, size long, parity binary, set binary"), "sets-to-compare")

    @F.pandas_udf("boolean")
    def possible(a: pd.Series, b: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([parities_agree(x, y, n, similarity) for x, y, n in zip(a, b, sizes)], dtype=bool)

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            x, y = (np.frombuffer(s, "V5") for s in (x, y))
            both = len(set(x.tolist()) & set(y.tolist()))
            out.append(100 * both >= similarity * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    def both(pairs: DataFrame, of_sets: DataFrame) -> DataFrame:
        """Each pair with what the two sets have, as `x` and `y`, and their sizes together."""
        left, right = of_sets.toDF("id_a", "a", "n", "x"), of_sets.toDF("id_b", "b", "m", "y")
        return pairs.join(left, ["id_a", "a"]).join(right, ["id_b", "b"]).withColumn("sizes", F.col("n") + F.col("m"))

    # The bit map also lets some copies pass; the id tells the one document that stands for a set.
    ends = ["id_a", "a", "id_b", "b"]
    pairs = pairs.select("a", "b").join(wanted.select(F.col("name").alias("a"), F.col("id").alias("id_a")), "a")
    pairs = pairs.join(wanted.select(F.col("name").alias("b"), F.col("id").alias("id_b")), "b")
    likely = both(pairs, found.select("id", "name", "size", "parity")).where(possible("x", "y", "sizes"))
    likely = work.keep(likely.select(ends).distinct(), "likely-pairs")
    met = likely.select("id_a", "a").union(likely.select("id_b", "b")).toDF("id", "name").distinct()
    compared = found.join(met, ["id", "name"], "left_semi").select("id", "name", "size", "set")
    links = both(likely, compared).where(similar("x", "y")).select("a", "b").distinct()
    links = work.keep(links, "links")
    work.drop(found, wanted, likely)
    return links


def near_duplicates(df: DataFrame, id_column: str = "doc_id", similarity: int = SIMILARITY) -> DataFrame:
    """Set size and component of every document.

    `df` has a long id and `text`. A text's set holds its distinct runs of five words; a
    shorter text is one run; NULL, empty and blank texts have no run and link with nothing.
    Two documents link when their sets' Jaccard similarity is at least `similarity`
    hundredths. The result has the id, `n_shingles` and `component_id`, the smallest id that
    can be reached by links. Rows that share an id count as one document. A row without an id
    gets the component of the documents with an equal set, or NULL where there is none.
    """
    texts = df.select(F.col(id_column).alias("id"), "text")
    with Workspace(df.sparkSession) as work:
        found = work.keep(keyed(texts, similarity), "sketches")
        documents = found.where("key IS NULL").select("id", "name", *[F.col("sketch")[i].alias(c) for i, c in enumerate(SKETCH)])
        documents = work.keep(documents, "documents")
        sets = documents.where("n > 0").groupBy("name").agg(F.min("id").alias("stand"), *[F.first(c).alias(c) for c in SKETCH])
        sets = work.keep(sets.where("stand IS NOT NULL"), "sets")
        met = work.keep(meetings(found.where("key IS NOT NULL").select("key", "name", "slack")), "meetings")
        work.drop(found)
        joined = linked_sets(met, sets, texts, similarity, work)

        groups = sets.select("name", "stand").join(joined.toDF("name", "component"), "name")
        smallest = groups.groupBy("component").agg(F.min("stand").alias("component_id"))
        groups = groups.join(smallest, "component").select("name", "component_id")
        groups = sets.select("name", "stand").join(groups, "name", "left")
        groups = groups.select("name", F.coalesce("component_id", "stand").alias("component_id"))
        placed = documents.select("id", "name", "n").join(groups, "name", "left")
        component = F.coalesce("component_id", "id").alias("component_id")
        return staged(placed.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component), "near-duplicates")


def linked_sets(met: DataFrame, sets: DataFrame, texts: DataFrame, similarity: int, work: Workspace) -> DataFrame:
    """The component of every set that is similar to another, as `node` and `component`."""
    light = sets.select("name", F.struct(*SKETCH))

    def placed(df: DataFrame, column: str, component: str) -> DataFrame:
        df = df.join(joined.toDF(column, component), column, "left")
        return df.withColumn(component, F.coalesce(component, column))

    pairs = met.where("b IS NOT NULL").groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    pairs = pairs.join(light.toDF("a", "x"), "a").join(light.toDF("b", "y"), "b")
    pairs = work.keep(pairs.where(sketches_agree(similarity)).select("a", "b", "shared"), "pairs")

    nearest = work.keep(pairs.groupBy("a").agg(F.max_by("b", F.struct("shared", "b")).alias("b")), "nearest")
    links = verified(nearest, sets, texts, similarity, work)
    joined = components(links, work)

    rest = placed(placed(pairs.join(nearest, ["a", "b"], "left_anti"), "a", "ca"), "b", "cb")
    rest = work.keep(rest.where("ca != cb").select("a", "b"), "pairs-across")
    if not rest.isEmpty():
        links = links.unionByName(verified(rest, sets, texts, similarity, work))
        joined = components(links, work)

    # In large groups not all pairs have been compared; those across components still count.
    members = placed(met.where("key IS NOT NULL").select("key", "slack", "a"), "a", "ca")
    parts = members.groupBy("key", "ca").agg(F.count("a").alias("n")).groupBy("key")
    split = parts.agg(F.count("ca").alias("parts"), F.max_by("ca", F.struct("n", "ca")).alias("main")).where("parts > 1")
    members = work.keep(members.join(split.drop("parts"), "key").join(light.toDF("a", "x"), "a"), "members")
    # Members of a group's largest component are not paired with each other.
    others = members.select("key", F.col("a").alias("b"), F.col("ca").alias("cb"), F.col("x").alias("y"), F.col("slack").alias("room"))
    across = members.where("ca != main").join(others, "key").where((F.col("ca") != F.col("cb")) & (F.col("slack") + F.col("room") >= 0) & sketches_agree(similarity))
    across = across.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    across = work.keep(across.join(pairs, ["a", "b"], "left_anti"), "pairs-across")
    if not across.isEmpty():
        joined = components(links.unionByName(verified(across, sets, texts, similarity, work)), work)
    return joined


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near-duplicates of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
