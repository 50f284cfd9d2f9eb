"""Repair of conversations with missing, repeated, cut or misattributed turns.

Turns are numbered over the whole table and searched in stretches of
``STRETCH`` rows, so a conversation may hold any share of the table. A stretch
at which a conversation enters or leaves is first reduced to the costs between
its entry and exit states; a backward pass over those few numbers tells each
stretch what every exit will cost, and a forward pass picks its entry.

Rows are taken by turn, nulls first, then by role and text; equal rows stay
side by side. A null text counts as blank, a null role as none. Rows without a
conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm import edit_search as search
from playmart.llm.storage import stored
from playmart.operators.ids import number_rows

STRETCH = 512
BLANKS = " \t\n\x0b\f\r"
LEGAL_PAIRS = ("su", "ua", "au")


def mark_turns(turns: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Number the turns and name each one's first fault.

    ``turns`` has conv_id, turn, role and text. Added are ``position`` in the
    whole table, ``stretch``, the role's ``initial`` and ``fault``: 'blank',
    'duplicate' (role and text occur earlier in the conversation), 'truncated'
    (no full stop, exclamation or question mark at the end) or null.
    """
    rows = number_rows(turns.select("conv_id", "turn", "role", "text"), ["conv_id", "turn", "role", "text"], "position", start=0)
    firsts = (rows.groupBy("conv_id", "role", "text").agg(F.min("position").alias("position"))
              .select("position", F.lit(True).alias("first")))
    end = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    fault = (F.when(end == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return stored(rows.join(firsts, "position", "left").select(
        "conv_id", "turn", "role", "text", "position", F.floor(F.col("position") / stretch).alias("stretch"),
        F.left(F.coalesce("role", F.lit("")), F.lit(1)).alias("initial"), fault.alias("fault")), "turns")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _made_from(rows: DataFrame, make: Callable[[Iterator[dict]], Iterator[tuple]], columns: str, size: int = 1000) -> DataFrame:
    """The rows that ``make`` yields from the rows of each task, in their order."""
    schema = rows.sparkSession.createDataFrame([], columns).toArrow().schema

    def batches(source):
        made = make(_rows(source))
        while held := list(islice(made, size)):
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in held], schema=schema)

    return rows.mapInArrow(batches, columns)


def _turns(rows: list[dict]) -> list[search.Turn]:
    return [search.Turn(r["initial"], r["fault"] in ("blank", "duplicate"), r["fault"] == "truncated") for r in rows]


def _parts(rows: Iterator[dict]) -> Iterator[list[tuple]]:
    """For each stretch, its conversations as (conv_id, rows), in order."""
    for _, own in groupby(rows, itemgetter("stretch")):
        yield [(conv_id, list(turns)) for conv_id, turns in groupby(own, itemgetter("conv_id"))]


def cheapest_edits(marked: DataFrame) -> DataFrame:
    """The edits that repair each conversation at the least cost, one row each.

    Columns: conv_id, stretch and step (their order), edit (K, R, D or I),
    position of the turn (null if inserted) and new_role (null if unchanged).
    """
    id_type = marked.schema["conv_id"].dataType.simpleString()
    turns = marked.select("conv_id", "stretch", "position", "initial", "fault")

    def crossing_costs(rows):
        """Costs between entry and exit states where a conversation may go on beyond the stretch."""
        for parts in _parts(rows):
            for conv_id, own in parts[:1] + parts[1:][-1:]:
                found = [search.cheapest(_turns(own), entry, {leave: (0, "")}) for entry in search.STATES for leave in search.STATES]
                yield conv_id, own[0]["stretch"], [None if x is None else x[0] for x in found]

    def costs_to_come(rows):
        """Cost of all that follows each exit state; stretches of a conversation come last first."""
        for conv_id, own in groupby(rows, itemgetter("conv_id")):
            after, last = [search.CLOSING[state][0] for state in search.STATES], True
            for row in own:
                yield conv_id, row["stretch"], after, last
                n = len(after)
                after = [min(cost + more for cost, more in zip(row["costs"][n * s:n * s + n], after, strict=True) if cost is not None)
                         for s in search.STATES]
                last = False

    def choices(rows):
        """The best edits of each conversation and stretch, for every state in which it may be entered."""
        for parts in _parts(rows):
            for conv_id, own in parts:
                after, whole = own[0]["after"], _turns(own)
                ends = search.CLOSING
                if after and not own[0]["last"]:
                    ends = {state: (cost, "") for state, cost in zip(search.STATES, after, strict=True)}
                found = [search.cheapest(whole, entry, ends) for entry in (search.STATES if after else search.STATES[:1])]
                yield (conv_id, own[0]["stretch"], own[0]["position"], [audit for _, audit, _ in found],
                       [search.new_roles(whole, entry, audit) for entry, (_, audit, _) in enumerate(found)],
                       [leave for _, _, leave in found])

    def chosen(rows):
        """Follow each conversation from its start through its stretches."""
        for conv_id, own in groupby(rows, itemgetter("conv_id")):
            state = search.START
            for row in own:
                yield conv_id, row["stretch"], row["position"], row["audits"][state], row["roles"][state]
                state = row["exits"][state]

    tasks = int(marked.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def by_stretch(rows: DataFrame) -> DataFrame:
        """A fixed number of tasks: small rows take long to search and must not be put together by size."""
        return rows.repartition(tasks, "stretch").sortWithinPartitions("stretch", "position")

    def by_conversation(rows: DataFrame, stretch) -> DataFrame:
        return rows.repartition("conv_id").sortWithinPartitions(F.col("conv_id"), stretch)

    costs = _made_from(by_stretch(turns), crossing_costs, f"conv_id {id_type}, stretch long, costs array<int>")
    to_come = _made_from(by_conversation(costs, F.col("stretch").desc()), costs_to_come,
                         f"conv_id {id_type}, stretch long, after array<int>, last boolean").alias("c")
    known = turns.alias("t").join(
        to_come, (F.col("t.stretch") == F.col("c.stretch")) & F.col("t.conv_id").eqNullSafe(F.col("c.conv_id")), "left")
    found = _made_from(
        by_stretch(known.select("t.*", "after", "last")), choices,
        f"conv_id {id_type}, stretch long, position long, audits array<string>, roles array<string>, exits array<int>")
    audits = _made_from(
        by_conversation(found, F.col("stretch")), chosen,
        f"conv_id {id_type}, stretch long, position long, audit string, roles string")
    edits = audits.select("*", F.posexplode(F.split("audit", "")).alias("step", "edit"))
    read = F.length(F.translate(F.substring(F.col("audit"), F.lit(1), F.col("step")), "I", ""))
    role = F.substring(F.col("roles"), F.col("step") + 1, F.lit(1))
    return edits.select(
        "conv_id", "stretch", "step", "edit", F.when(F.col("edit") != "I", F.col("position") + read).alias("position"),
        F.when(role == "u", "user").when(role == "a", "assistant").alias("new_role"))


def edited_turns(marked: DataFrame, edits: DataFrame) -> DataFrame:
    """All turns with their edits: conv_id, stretch, step, edit, role, text and cost.

    Without those whose edit is D, and sorted by stretch and step, they are the
    repaired conversations.
    """
    was = marked.select("position", "role", "text", "fault")
    completed = F.when((F.col("fault") == "truncated") & (F.col("edit") != "D"), search.COMPLETE).otherwise(0)
    cost = F.when(F.col("edit") == "D", search.DELETE).when(F.col("edit") == "I", search.INSERT).when(
        F.col("edit") == "R", search.REROLE).otherwise(0) + completed
    return edits.join(was, "position", "left").select(
        "conv_id", "stretch", "step", "edit", F.coalesce("new_role", "role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), cost.cast("long").alias("cost"))


def repair_digests(edited: DataFrame) -> DataFrame:
    """For each conversation its cost, its audit and the SHA-256 of the repaired text.

    That text has a line ``role:text`` for each turn. It is read turn by turn,
    so memory does not follow the length of a conversation.
    """
    def digests(rows):
        for conv_id, own in groupby(rows, itemgetter("conv_id")):
            cost, audit, digest, between = 0, [], hashlib.sha256(), ""
            for row in own:
                cost += row["cost"]
                audit.append(row["edit"])
                if row["edit"] != "D":
                    digest.update(f"{between}{row['role']}:{row['text']}".encode())
                    between = "\n"
            yield conv_id, cost, "".join(audit), digest.hexdigest()

    id_type = edited.schema["conv_id"].dataType.simpleString()
    return _made_from(edited.repartition("conv_id").sortWithinPartitions("conv_id", "stretch", "step"), digests,
                      f"conv_id {id_type}, cost long, audit string, repaired_sha256 string")


def conversation_faults(marked: DataFrame) -> DataFrame:
    """For each conversation its missing turn numbers and its blank, duplicate, truncated
    and illegal turns (illegal: may not follow the turn before)."""
    before = marked.select((F.col("position") + 1).alias("position"), F.col("conv_id").alias("_conv"), F.col("initial").alias("_initial"))
    illegal = F.col("_initial").isNotNull() & F.col("conv_id").eqNullSafe(F.col("_conv")) & ~F.concat("_initial", "initial").isin(*LEGAL_PAIRS)
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    return marked.drop("text").join(before, "position", "left").groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.count_if(illegal).alias("illegal"))


def repair_report(turns: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """One row per conversation: its faults, and the cost, audit and checksum of its repair."""
    marked = mark_turns(turns, stretch)
    repaired = repair_digests(edited_turns(marked, cheapest_edits(marked))).alias("r")
    faults = conversation_faults(marked).alias("f")
    return (faults.join(repaired, F.col("f.conv_id").eqNullSafe(F.col("r.conv_id")))
            .select("f.*", "r.cost", "r.audit", "r.repaired_sha256"))
