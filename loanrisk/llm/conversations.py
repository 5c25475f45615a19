"""Repair of conversations whose messages are missing, repeated, cut off or in the wrong role.

A conversation should read `(system? (user assistant)+)?`. Messages can be kept, given the
other role, deleted, or added; the cheapest such edits make the repair. What an edit may do
depends only on where in the pattern the conversation stands, so a message is a small matrix
that holds the cheapest edits between any two of these states, and a stretch of messages is
the min-plus product of their matrices.

Conversations are alike in their sequences of roles and faults. Sequences are compressed with
rules that all conversations share (Re-Pair: the most frequent pair becomes a symbol, over and
again). The matrix of a rule is worked out once, from the two symbols it stands for, and serves
wherever the rule occurs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from loanrisk.sources.staging import staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Characters that separate words.
SPACE = " \t\n\x0b\f\r"
#: Costs of the edits, and of leaving a message that is cut off.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
#: States of the pattern: nothing yet, after the system's, a user's, an assistant's message.
STATES, COMPLETE = range(4), (0, 3)
#: The state that a message of each role leads to, from the states that allow it.
FOLLOWS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
NEXT = {0: 2, 1: 2, 2: 3, 3: 2}
ROLES = {2: "user", 3: "assistant"}
#: Each symbol stands for a role's initial (`-`: any other) and a fault.
INITIALS = "sua-"
FAULTS = ["", "blank", "duplicate", "truncated"]
SYMBOLS = {chr(ord("A") + 4 * f + i): (initial, fault) for f, fault in enumerate(FAULTS) for i, initial in enumerate(INITIALS)}
#: Rules of the grammar: rounds in which pairs are counted, and pairs that become symbols in each.
ROUNDS, PAIRS = 5, 24
#: Characters from here on name the rules.
FIRST_RULE = 0x100
#: Messages whose symbols are gathered together before they meet the rest of their conversation.
BLOCK_BITS = 12

#: For two states, the cost of the cheapest edits between them and the edits' initials.
Transfer = dict[tuple[int, int], tuple[int, str]]


def cheapest(paths: Iterator[tuple[tuple[int, int], tuple[int, str]]]) -> Transfer:
    """The cheapest of the edits between each two states; ties go to the first in text order.

    Edits of the same messages never start with one another at equal cost, so this order
    stays the same whatever follows, and products may be taken in any grouping.
    """
    best: Transfer = {}
    for states, path in paths:
        if states not in best or path < best[states]:
            best[states] = path
    return best


def message_transfer(initial: str, fault: str) -> Transfer:
    """Edits of one message, with those that add messages before it."""

    def paths():
        for start in STATES:
            at, cost, edits = start, 0, ""
            for _ in range(3):  # more than two added messages lead back to a state already met
                yield (start, at), (cost + DELETE, edits + "D")
                if fault not in ("blank", "duplicate"):
                    extra = CUT_OFF if fault == "truncated" else 0
                    yield (start, NEXT[at]), (cost + REROLE + extra, edits + "R")
                    if at in FOLLOWS.get(initial, {}):
                        yield (start, FOLLOWS[initial][at]), (cost + KEEP + extra, edits + "K")
                at, cost, edits = NEXT[at], cost + INSERT, edits + "I"

    return cheapest(paths())


def product(left: Transfer, right: Transfer) -> Transfer:
    """The edits of one stretch followed by those of another."""
    return cheapest(
        ((i, j), (cost + more, edits + rest))
        for (i, k), (cost, edits) in left.items()
        for (same, j), (more, rest) in right.items()
        if k == same
    )


def rule_transfers(rules: list[str]) -> dict[str, Transfer]:
    """The transfer of every symbol; rules come after the symbols that they stand for."""
    found = {symbol: message_transfer(*meaning) for symbol, meaning in SYMBOLS.items()}
    for i, pair in enumerate(rules):
        found[chr(FIRST_RULE + i)] = product(found[pair[0]], found[pair[1]])
    return found


def cheapest_repair(symbols: str, transfers: dict[str, Transfer]) -> tuple[int, str]:
    """Cost and edits' initials of the best repair of a sequence.

    The edits so far are a rope, whose pieces are joined once at the end. `rank` is their
    order as text, which is all that comparing longer edits takes.
    """
    ends = {0: (0, 0, None)}  # state: cost, rank and rope of the edits that lead there
    for symbol in symbols:
        best = {}
        for (i, j), (cost, edits) in transfers[symbol].items():
            if i in ends:
                path = (ends[i][0] + cost, ends[i][1], edits, i)
                if j not in best or path < best[j]:
                    best[j] = path
        ranks = {key: n for n, key in enumerate(sorted({path[1:3] for path in best.values()}))}
        ends = {j: (cost, ranks[rank, edits], (ends[i][2], edits)) for j, (cost, rank, edits, i) in best.items()}
    closing = {0: [""], 1: ["II"], 2: ["I"], 3: [""]}
    cost, _, edits, rope = min((c + INSERT * len(e), rank, e, rope) for j, (c, rank, rope) in ends.items() for e in closing[j])
    pieces = [edits]
    while rope:
        rope, piece = rope
        pieces.append(piece)
    return cost, "".join(reversed(pieces))


def message_order(*before: str | Column) -> list[str | Column]:
    """The order of messages: those without a turn first, equal turns by role and text."""
    return [*before, F.col("turn").asc_nulls_first(), "role", "one", "two"]


def with_text_hashes(messages: DataFrame) -> DataFrame:
    """Add two hashes, `one` and `two`, that stand for the text; NULL roles and texts become a space."""
    filled = messages.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    return filled.withColumns({"one": F.xxhash64("text"), "two": F.xxhash64(F.lit(1), "text")})


def messages_in_order(messages: DataFrame) -> DataFrame:
    """What decides about each message, without its text, numbered (`at`) in the order of conversations and turns.

    A long conversation spreads over many tasks.
    """
    end = F.rtrim("text", F.lit(SPACE))
    fault = F.when(end == "", 1).when(~F.right(end, F.lit(1)).isin(*".!?"), 3).otherwise(0)
    first = F.substring("role", 1, 1)
    initial = F.when(first.isin(*INITIALS[:3]), F.instr(F.lit(INITIALS), first) - 1).otherwise(3)
    rows = with_text_hashes(messages).select("conv_id", "turn", "role", "one", "two", fault.alias("fault"), initial.alias("initial"))
    partitions = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(partitions, *message_order("conv_id")).sortWithinPartitions(*message_order("conv_id"))
    return staged(rows.withColumn("at", F.monotonically_increasing_id()), "messages-in-order")


def message_sequences(rows: DataFrame) -> DataFrame:
    """Each conversation's `sequence` of symbols, gathered in blocks first."""
    first = rows.groupBy("conv_id", "role", "one", "two").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when((F.col("fault") != 1) & F.col("first").isNull(), 2).otherwise(F.col("fault"))
    coded = rows.join(first, "at", "left").withColumn("symbol", F.char(4 * fault + F.col("initial") + ord("A")))

    def gathered(place: str, symbols: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(place, symbols))), lambda m: m[symbols]), "")

    blocks = coded.groupBy("conv_id", F.shiftright("at", BLOCK_BITS).alias("block")).agg(gathered("at", "symbol").alias("symbols"))
    return blocks.groupBy("conv_id").agg(gathered("block", "symbols").alias("sequence"))


def shared_rules(sequences: DataFrame) -> list[str]:
    """Pairs of symbols that become new symbols, most frequent first, counted over all `sequences`.

    Each round takes pairs that have no symbol in common, so their order does not matter. The number
    of rules has a fixed bound, which costs compression in very varied tables but no result.
    """
    rules: list[str] = []
    column = F.col("sequence")
    for _ in range(ROUNDS):
        pairs = F.transform(F.sequence(F.lit(1), F.length("packed") - 1), lambda i: F.substring(F.col("packed"), i, F.lit(2)))
        packed = sequences.select(column.alias("packed"), "n").where(F.length("packed") > 1)
        counts = packed.select(F.explode(pairs).alias("pair"), "n").groupBy("pair").agg(F.sum("n").alias("n"))
        taken: set[str] = set()
        for pair, _ in counts.where("n > 1").orderBy(F.desc("n"), "pair").limit(PAIRS).collect():
            if not taken & set(pair):
                taken |= set(pair)
                column = F.replace(column, F.lit(pair), F.lit(chr(FIRST_RULE + len(rules))))
                rules.append(pair)
        if not taken:
            break
    return rules


def audit_conversations(messages: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of every conversation.

    `messages` has `conv_id`, `turn`, `role` and `text`; a NULL role or text counts as a space.
    Messages stand in the order of their turns, those without a turn first and equal turns by
    role. A message is `blank`, else `duplicate` if its role and text occurred before, else
    `truncated` if it does not end with a full stop, question or exclamation mark; the result
    counts each. `gaps` counts the missing turns between the first and the last, `illegal` the
    neighbours whose roles may not follow each other. Blank and duplicate messages have to go.

    `cost` and `audit` describe the repair: an initial for each edit in order (Keep, Rerole,
    Delete, Insert). Of equally cheap repairs the first in text order counts.
    """
    rows = messages_in_order(messages)
    sequences = staged(message_sequences(rows), "sequences")
    different = staged(sequences.groupBy("sequence").agg(F.count(F.lit(1)).alias("n")), "different-sequences")
    rules = shared_rules(different)
    transfers = rule_transfers(rules)

    @F.pandas_udf("cost long, audit string")
    def repaired(column: pd.Series) -> pd.DataFrame:
        found = []
        for sequence in column:
            for i, pair in enumerate(rules):
                sequence = sequence.replace(pair, chr(FIRST_RULE + i))
            found.append(cheapest_repair(sequence, transfers))
        return pd.DataFrame(found, columns=["cost", "audit"])

    def those(fault: str) -> Column:
        others = "".join(symbol for symbol, (_, f) in SYMBOLS.items() if f != fault)
        return F.length(F.translate("sequence", others, "")).cast("long").alias(fault)

    initials = F.translate("sequence", "".join(SYMBOLS), "".join(i for i, _ in SYMBOLS.values()))
    allowed = F.regexp_count("initials", F.lit("s(?=u)|u(?=a)|a(?=u)"))
    repairs = different.withColumn("initials", initials).withColumn("repair", repaired("sequence"))
    illegal = (F.length("initials") - 1 - allowed).cast("long").alias("illegal")
    repairs = repairs.select("sequence", *map(those, FAULTS[1:]), illegal, "repair.*")
    missing = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long")
    gaps = rows.select("conv_id", "turn").distinct().groupBy("conv_id").agg(missing.alias("gaps"))
    found = sequences.join(repairs, "sequence").join(gaps.withColumnRenamed("conv_id", "_id"), F.expr("conv_id <=> _id"))
    return found.select("conv_id", "gaps", *FAULTS[1:], "illegal", "cost", "audit")


def repaired_messages(messages: DataFrame, audits: DataFrame) -> DataFrame:
    """The messages that the edits in `audits` make of `messages`.

    The result has `conv_id`, `place` (from 0 in each conversation), `role`, `text` and the `edit`
    that a message comes from. Added messages have an empty text. A conversation's edits travel
    ahead of its messages, which are read one after another and never held together.
    """

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, edits, at, tail, state, place = None, "", 0, 0, 0, 0
        for batch in batches:
            out = []

            def write(role: str, text: str, edit: str) -> None:
                nonlocal place
                out.append((conversation, place, role, text, edit))
                place += 1

            def insert(until: int) -> None:
                nonlocal at, state
                while at < until and edits[at] == "I":
                    state, at = NEXT[state], at + 1
                    write(ROLES[state], "", "I")

            for own, role, text, audit in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "audit"))):
                if audit is not None:
                    conversation, edits, at, state, place = own, audit, 0, 0, 0
                    tail = len(audit.rstrip("I"))
                    continue
                insert(tail)
                edit, at = edits[at], at + 1
                if edit == "K":
                    state = FOLLOWS[role[:1]][state]
                    write(role, text, edit)
                elif edit == "R":
                    state = NEXT[state]
                    write(ROLES[state], text, edit)
                if at == tail:
                    insert(len(edits))
            columns = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [f.name for f in schema])

    key = messages.schema["conv_id"].dataType
    schema = T.StructType([T.StructField("conv_id", key)])
    schema = schema.add("place", "long").add("role", "string").add("text", "string").add("edit", "string")
    types = [f.type for f in to_arrow_schema(schema)]
    told = audits.select("conv_id", "audit")
    rows = with_text_hashes(messages).unionByName(told, allowMissingColumns=True)
    partitions = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(partitions, "conv_id").sortWithinPartitions(*message_order("conv_id", F.col("audit").isNull()))
    return rows.select("conv_id", "role", "text", "audit").mapInArrow(replay, schema)
