"""Finding and mending faults in the structure of conversations: missing, blank, repeated, cut-off and misplaced turns.

A sound conversation starts with at most one system turn and then alternates between user and assistant, ending with
the assistant.  The cheapest edits that lead there depend only on a conversation's signature: one letter a turn, for
its role and fault.  Signatures with a common ending have the same edits to choose from in it.  So all signatures
are sorted by their reversed text, which makes them an automaton whose nodes are the distinct endings.  For each node
and each place in the grammar, the cost to the end and the first letter of the best edits are worked out once,
however many conversations share the ending.

Edits are named by letters: K keep, R change the role to user or assistant, D delete, I insert an empty turn.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.session import new_run_dir

RE_ROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

# White space of ASCII; a turn without other characters is blank.
SPACE = " \t\n\x0b\x0c\r"

# Letters of a signature by fault, for turns of a system, user, assistant and any other role.
SOUND, CUT, BLANK, REPEATED = "suao", "SUAO", "1234", "5678"

# Places in the grammar: at the start, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)

# The place after a user or assistant turn that fits each place.
FOLLOWS = (USER, USER, ASSISTANT, USER)

# The place that a kept turn leads to, by place and role; None where it doesn't fit.
KEEPS = (
    {"s": SYSTEM, "u": USER},
    {"u": USER},
    {"a": ASSISTANT},
    {"u": USER},
)

# Edits behind the last turn, by place.
ENDINGS = ("", "II", "I", "")

# Columns of a piece of a signature.
PIECE = ("conv", "stretch", "number", "letters", "turns", "first", "last")

# Turns whose order is settled in one task; a longer conversation is dealt over several.
STRETCH = 1 << 16


def _ordered(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The columns that are read, nulls as one space, with what orders turns of the same number."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in (role_col, text_col))
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return rows.select(
        "*",
        F.substring("text", 1, 32).alias("head"),
        F.xxhash64("role", "text").alias("hash"),
        F.xxhash64("text", "role").alias("hash2"),
    )


ORDER = ("turn", "role", "head", "hash", "hash2")


def _letter() -> Column:
    """Signature letter of a turn, repeated ones aside."""
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(4)
    written = F.rtrim(F.col("text"), F.lit(SPACE))
    fault = (
        F.when(written == "", F.lit(BLANK))
        .when(F.right(written, F.lit(1)).isin(".", "!", "?"), F.lit(SOUND))
        .otherwise(F.lit(CUT))
    )
    return F.substring(fault, role, F.lit(1))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letters of consecutive turns of a conversation as one text, in pieces of a batch at most.

    Rows come sorted; ``turns`` counts the different numbers that begin in a piece.
    """
    number, before = 0, None
    for batch in batches:
        made = []
        rows = zip(*(batch[c].to_pylist() for c in ("conv", "stretch", "turn", "letters")))
        for (conv, stretch), own in groupby(rows, key=lambda row: row[:2]):
            letters, turns, first, last = [], 0, None, None
            for row in own:
                letters.append(row[3])
                if row[2] is not None and row[:3] != before:
                    first, last, turns = row[2] if first is None else first, row[2], turns + 1
                before = row[:3]
            made.append((conv, stretch, number, "".join(letters), turns, first, last))
            number += 1
        columns = list(zip(*made)) or [()] * 7
        kinds = [batch["conv"].type, pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], list(PIECE))


def signatures(rows: DataFrame) -> DataFrame:
    """(conv, signature, gaps) of every conversation; gaps are the numbers missing between its first and last turn.

    Copies of a turn at the same number are counted before they are shuffled, and the first place of a text that a
    conversation repeats is a minimum, so no task holds all copies.
    """
    counted = rows.groupBy("conv", *ORDER).agg(F.first(_letter()).alias("letter"), F.count("*").cast("int").alias("copies"))
    firsts = counted.groupBy("conv", "hash", "hash2").agg(F.min(F.struct("turn")).alias("at")).select(
        F.col("conv").alias("first_conv"), F.col("hash").alias("first_hash"), F.col("hash2").alias("first_hash2"), F.col("at.turn").alias("first_turn")
    )
    same = [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in ("conv", "turn", "hash", "hash2")]
    repeated = F.translate("letter", SOUND + CUT, REPEATED * 2)
    first_copy = F.when(F.col("first_hash").isNull(), repeated).otherwise(F.col("letter"))
    letters = F.concat(first_copy, F.repeat(repeated, F.col("copies") - 1))
    # Null numbers come first.
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH).cast("long"), F.lit(-(1 << 62)))
    dealt = (
        counted.join(firsts, same, "left")
        .select("conv", *ORDER, letters.alias("letters"), stretch.alias("stretch"))
        .repartition("conv", "stretch")
        .sortWithinPartitions("conv", "stretch", *ORDER)
        .select("conv", "stretch", "turn", "letters")
    )
    numbers = T.StructType.fromDDL("stretch long, number long, letters string, turns long, first long, last long")
    pieces = dealt.mapInArrow(_stretches, T.StructType([rows.schema["conv"], *numbers.fields]))
    in_order = F.array_sort(F.collect_list(F.struct("stretch", "number", "letters")))
    span = F.max("last") - F.min("first") + 1 - F.sum("turns")
    return pieces.groupBy("conv").agg(
        F.array_join(F.transform(in_order, lambda piece: piece.letters), "").alias("signature"),
        F.coalesce(span, F.lit(0)).alias("gaps"),
    )


def _step(letter: str, after: list[int]) -> tuple[list[int], str]:
    """Cost to the end and first edit for each place before a turn, given the costs behind it."""
    cost, edit = [DELETE + c for c in after], ["D"] * 4
    if letter != "x":
        extra = CUT_OFF if letter.isupper() else 0
        for place in range(4):
            kept = KEEPS[place].get(letter.lower())
            if kept is not None and extra + after[kept] < cost[place]:
                cost[place], edit[place] = extra + after[kept], "K"
            if RE_ROLE + extra + after[FOLLOWS[place]] < cost[place]:
                cost[place], edit[place] = RE_ROLE + extra + after[FOLLOWS[place]], "R"
    # A turn inserted between user and assistant turns changes the place, so those two come first.
    without = list(cost)
    for place in (USER, ASSISTANT, START, SYSTEM):
        behind = without if place in (USER, ASSISTANT) else cost
        inserted = INSERT + behind[FOLLOWS[place]]
        if inserted < cost[place] or inserted == cost[place] and edit[place] > "I":
            cost[place], edit[place] = inserted, "I"
    return cost, "".join(edit)


class Endings:
    """The nodes of the automaton on the way to the last signature: costs and first edits for each ending of it."""

    def __init__(self) -> None:
        self.reversed = ""
        self.costs = array("q", [INSERT * len(e) for e in ENDINGS])
        self.edits: list[str] = [""]
        self.steps = 0

    def repair(self, signature: str) -> tuple[int, str]:
        """Cost and letters of the cheapest edits, ties to the smaller text.

        Endings shared with the signature given before are not worked out again.
        """
        backwards = signature[::-1]
        shared = len(commonprefix([self.reversed, backwards]))
        del self.costs[4 * (shared + 1) :], self.edits[shared + 1 :]
        for letter in backwards[shared:]:
            cost, edit = _step(letter, self.costs[-4:].tolist())
            self.costs.extend(cost)
            self.edits.append(edit)
            self.steps += 1
        self.reversed = backwards
        place, made = START, []
        for left in range(len(signature), 0, -1):
            letter = self.edits[left][place]
            while letter == "I":
                made.append(letter)
                place = FOLLOWS[place]
                letter = self.edits[left][place]
            made.append(letter)
            if letter == "K":
                place = KEEPS[place][backwards[left - 1].lower()]
            elif letter == "R":
                place = FOLLOWS[place]
        return self.costs[-4], "".join(made) + ENDINGS[place]


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cheapest edits of signatures that come sorted by their reversed text."""
    endings = Endings()
    for batch in batches:
        found = [endings.repair(signature) for signature in batch["faults"].to_pylist()]
        costs, audits = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch["faults"], pa.array(costs, pa.int64()), pa.array(audits, pa.string())], ["faults", "cost", "audit"]
        )


def audit_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Faults and cheapest edits of every conversation.

    Returns ``conv``; ``gaps``, numbers missing between its first and last turn; ``blank``, ``duplicate`` and
    ``truncated``, turns by their first fault (nothing but white space; role and text seen earlier; last character
    not ``.``, ``!`` or ``?``); ``illegal``, neighbours whose roles don't follow each other; ``cost`` and ``audit``,
    the letters of the edits.  Keeping costs 0, a new role 3, deleting 4, inserting 3, and a truncated turn that
    stays 3 more; blank and repeated turns have to go.

    Turns are taken by number, nulls first; those with the same number by role and text.  Null roles and texts count
    as one space.  Roles go by their first letter.  An empty table gives no rows.  Needs a checkpoint folder.
    """
    folder = new_run_dir(turns.sparkSession, "conversations")
    signatures(_ordered(turns, conv_col, turn_col, role_col, text_col)).write.parquet(f"{folder}/signatures")
    found = turns.sparkSession.read.parquet(f"{folder}/signatures").withColumn(
        "faults", F.translate("signature", BLANK + REPEATED, "x" * 8)
    )
    different = found.select("faults").distinct().withColumn("backwards", F.reverse("faults"))
    by_ending = different.repartitionByRange("backwards").sortWithinPartitions("backwards").select("faults")
    edits = by_ending.mapInArrow(_repairs, "faults string, cost long, audit string")

    def count(letters: str) -> Column:
        return (F.length("signature") - F.length(F.translate("signature", letters, ""))).cast("long")

    roles = F.translate("signature", CUT + BLANK + REPEATED, SOUND * 3)
    illegal = F.length("signature") - 1 - F.regexp_count(roles, F.lit("(?=su|ua|au)"))
    return found.join(edits, "faults").select(
        "conv",
        "gaps",
        count(BLANK).alias("blank"),
        count(REPEATED).alias("duplicate"),
        count(CUT).alias("truncated"),
        illegal.cast("long").alias("illegal"),
        "cost",
        "audit",
    )


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns of mended conversations.  A conversation's edits come first, then its turns in order."""
    conv, letters, at, place, number = None, "", 0, START, 0

    def inserted() -> Iterator[tuple]:
        nonlocal at, place, number
        while letters[at : at + 1] == "I":
            place = FOLLOWS[place]
            yield conv, number, "user" if place == USER else "assistant", ""
            at, number = at + 1, number + 1

    def flush(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 4
        kinds = [kind, pa.int64(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv", "turn", "role", "text"])

    kind = pa.int64()
    for batch in batches:
        kind, rows = batch["conv"].type, []
        for own, audit, role, text in zip(*(batch[c].to_pylist() for c in ("conv", "audit", "role", "text"))):
            if audit is not None:
                rows.extend(inserted())
                conv, letters, at, place, number = own, audit, 0, START, 0
                continue
            rows.extend(inserted())
            letter, at = letters[at], at + 1
            if letter == "D":
                continue
            if letter == "K":
                place = KEEPS[place][role[0]]
            else:
                place = FOLLOWS[place]
                role = "user" if place == USER else "assistant"
            rows.append((conv, number, role, text))
            number += 1
        yield flush(rows)
    yield flush(list(inserted()))


def repair_conversations(
    turns: DataFrame,
    audits: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """(conv, turn, role, text) of all conversations after the edits of :func:`audit_conversations`, numbered from 0.

    The turns of a conversation follow each other in order within one partition.  They stream through their task,
    which holds only the letters of the edits.
    """
    rows = _ordered(turns, conv_col, turn_col, role_col, text_col).withColumn("audit", F.lit(None).cast("string"))
    both = audits.select("conv", "audit").unionByName(rows, allowMissingColumns=True)
    in_order = both.repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), *ORDER)
    schema = T.StructType([rows.schema["conv"], *T.StructType.fromDDL("turn long, role string, text string").fields])
    return in_order.select("conv", "audit", "role", "text").mapInArrow(_edited, schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each conversation whose turns follow each other."""
    conv, digest = None, None
    kind = pa.int64()

    def flush(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [(), ()]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), pa.array(columns[1], pa.string())], ["conv", "sha256"])

    for batch in batches:
        kind, found = batch["conv"].type, []
        for own, turn, role, text in zip(*(batch[c].to_pylist() for c in ("conv", "turn", "role", "text"))):
            if turn == 0:
                if digest:
                    found.append((conv, digest.hexdigest()))
                conv, digest = own, sha256(f"{role}:{text}".encode())
            else:
                digest.update(f"\n{role}:{text}".encode())
        yield flush(found)
    if digest:
        yield flush([(conv, digest.hexdigest())])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv, sha256) over the lines ``role:text`` of each conversation that :func:`repair_conversations` returns.

    Conversations without turns have no row.
    """
    return repaired.mapInArrow(_digests, T.StructType([repaired.schema["conv"], T.StructField("sha256", T.StringType())]))
