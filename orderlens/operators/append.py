"""Judging insert batches all-or-nothing, in arrival order.

Batches apply in order of (received_at, batch_id); a redelivered
(batch_id, seq) counts once.  A batch is accepted only if every tuple has the
right field count and every field fits, no key is NULL, repeated within the
batch or already present, and every non-NULL reference has a parent
(orders.customer_id in customers; order_items.order_id in the order headers
and product_id in products) -- all judged against the tables as they stand
after the earlier accepted batches.

Applying batches one after another would run one job per batch.  Instead:

1. Every per-tuple rule that does not depend on other batches (field count
   and types, NULL or repeated keys, keys already in the tables, references
   already satisfied by the tables) is evaluated in one distributed pass.
2. What remains depends on *earlier* batches only: a key that an earlier
   batch also inserts (a collision if that batch is accepted) and a parent
   that only an earlier batch supplies (satisfied if one that inserts it is
   accepted).  Both are "key events": per key, ordered by batch arrival, a
   running maximum over the earlier inserts tells whether an accepted batch
   already inserted the key -- a single pass per key, never one row per pair
   of batches sharing it.
3. The batch-status table (one row per batch) is resolved as a fixpoint:
   each round decides every batch whose events are settled.  The earliest
   undecided batch is always decidable, so the loop ends; a rejection is
   final as soon as one event is bad, so rounds stay few.  Each round's
   status table is checkpointed to cut its lineage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions.fields import TARGETS, tuple_is_valid, typed_fields
from orderlens.operators.batches import unique_tuples
from orderlens.operators.ranking import checkpoint_dir_of
from orderlens.sources.tables import OrderTables

# References a batch tuple makes: target -> [(column position, relation, parent target)].
REFERENCES = {
    "customers": [],
    "products": [],
    "orders": [(1, "orders.customer_id", "customers")],
    "order_items": [(1, "order_items.order_id", "orders"), (2, "order_items.product_id", "products")],
}

OUTCOME_COLUMNS = ["batch_id", "target", "n_rows", "accepted", "n_bad_rows"]


class StoredKeys:
    """Answers "which of these (table, key) pairs are stored?" by semi-joining
    each table's key column with the asked keys.

    ``freeze``, when given, stores the asked keys so that Spark knows how few
    they are and sends them to the tables instead of shuffling the tables.
    """

    def __init__(self, t: OrderTables, freeze: Callable[[DataFrame], DataFrame] | None = None):
        self.t = t
        self.freeze = freeze or (lambda df: df)

    def present(self, pairs: DataFrame) -> DataFrame:
        """table, key: the pairs of ``pairs`` (table, key) held by a stored row."""
        pairs = self.freeze(pairs.select("table", "key").distinct())
        found = []
        for table in TARGETS:
            pk = schemas.PRIMARY_KEYS[table]
            wanted = pairs.where(F.col("table") == table).select(F.col("key").alias(pk))
            found.append(
                self.t.table(table).select(pk).join(wanted, pk, "left_semi").distinct().select(
                    F.lit(table).alias("table"), F.col(pk).alias("key")
                )
            )
        return reduce(DataFrame.unionByName, found)


def typed_tuples(batches: DataFrame) -> DataFrame:
    """One row per unique tuple: batch_id, seq, target, fields, _at (batch arrival time),
    valid, key, refs (the parents that a valid tuple names)."""
    tuples = unique_tuples(batches.where(F.col("target").isin(TARGETS)))
    arrival = tuples.groupBy("batch_id").agg(F.min("received_at").alias("_at"))
    frames = []
    for target in TARGETS:
        typed = typed_fields(F.col("fields"), target)
        valid = tuple_is_valid(F.col("fields"), target)
        refs = F.array(
            *[
                F.struct(F.lit(parent).alias("parent"), typed[pos].cast("bigint").alias("value"))
                for pos, _, parent in REFERENCES[target]
            ]
        ).cast("array<struct<parent:string,value:bigint>>")
        frames.append(
            tuples.where(F.col("target") == target).select(
                "batch_id",
                "seq",
                "target",
                "fields",
                valid.alias("valid"),
                typed[0].cast("bigint").alias("key"),
                F.when(valid, refs).alias("refs"),
            )
        )
    return reduce(DataFrame.unionByName, frames).join(arrival, "batch_id")


def _references(tuples: DataFrame) -> DataFrame:
    """Every non-NULL reference of a valid tuple: batch_id, seq, _at, parent, value."""
    refs = tuples.where(F.col("valid")).select("batch_id", "seq", "_at", F.explode("refs").alias("_r"))
    return refs.select(
        "batch_id", "seq", "_at", F.col("_r.parent").alias("parent"), F.col("_r.value").alias("value")
    ).where(F.col("value").isNotNull())


def judged_tuples(tuples: DataFrame, present: DataFrame) -> DataFrame:
    """The tuples with ``bad_alone``: whether they break a rule no matter what earlier batches do.

    ``present`` holds the (table, key) pairs that the tables already have.
    """
    repeated = (
        tuples.where(F.col("key").isNotNull())
        .groupBy("batch_id", "key")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("batch_id", "key", F.lit(True).alias("_repeated"))
    )
    stored = present.select(F.col("table").alias("target"), "key", F.lit(True).alias("_stored"))
    facts = tuples.join(repeated, ["batch_id", "key"], "left").join(stored, ["target", "key"], "left")
    bad_alone = (
        ~F.col("valid")
        | F.col("key").isNull()
        | F.coalesce(F.col("_repeated"), F.lit(False))
        | F.coalesce(F.col("_stored"), F.lit(False))
    )
    return facts.select("batch_id", "seq", "target", "fields", "_at", "valid", "key", bad_alone.alias("bad_alone"))


def _key_events(facts: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Every use of a key that depends on earlier batches, one row each.

    'occ' rows: a tuple, fine on its own, inserting ``key`` into table
    ``space`` (it collides if an earlier accepted batch inserted the key).
    'req' rows: a reference to parent ``key`` of table ``space`` that the
    tables do not hold (satisfied if an earlier accepted batch inserted it).
    Tuples that break a rule on their own do not insert anything, because
    their batch is rejected whatever happens.
    """
    occ = facts.where(~F.col("bad_alone")).select(
        F.col("target").alias("space"), "key", "_at", "batch_id", "seq", F.lit("occ").alias("kind")
    )
    # All tuples of one batch see the same earlier inserts, so references to
    # one parent from one batch collapse to a single event (seq NULL); many
    # lines naming the same new product stay one row per batch.
    req = (
        unresolved.select(F.col("parent").alias("space"), F.col("value").alias("key"), "_at", "batch_id")
        .distinct()
        .select("space", "key", "_at", "batch_id", F.lit(None).cast("int").alias("seq"), F.lit("req").alias("kind"))
    )
    return occ.unionByName(req)


def _event_states(events: DataFrame, statuses: DataFrame) -> DataFrame:
    """Judge each key event against the earlier inserts of the same key.

    Adds ``_hit`` (an earlier accepted batch inserted the key), ``_known``
    (every earlier insert of the key belongs to a decided batch).  Events of
    one key are ordered by batch arrival; a running maximum over the earlier
    'occ' rows answers both questions, so a key shared by many batches costs
    one pass over its events rather than one pair per two batches.
    """
    own = statuses.select("batch_id", F.col("accepted").alias("_own"))
    ev = events.join(own, "batch_id", "left")
    earlier = (
        Window.partitionBy("space", "key")
        .orderBy("_at", "batch_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_occ = F.col("kind") == "occ"
    hit = F.max(F.when(is_occ, F.coalesce(F.col("_own"), F.lit(False)))).over(earlier)
    pending = F.max(F.when(is_occ, F.col("_own").isNull())).over(earlier)
    return ev.select(
        "space",
        "key",
        "batch_id",
        "seq",
        "kind",
        F.coalesce(hit, F.lit(False)).alias("_hit"),
        (~F.coalesce(pending, F.lit(False))).alias("_known"),
    )


def _bad_events(kind: Column) -> Column:
    """An 'occ' event collides with an accepted insert; a 'req' event has none."""
    return F.when(kind == "occ", F.col("_hit")).otherwise(~F.col("_hit") & F.col("_known"))


def _resolve(statuses: DataFrame, events: DataFrame) -> DataFrame:
    """Decide batches round by round until none is undecided.

    statuses: batch_id, accepted (NULL = undecided).  A batch is rejected as
    soon as one of its events is bad, and accepted once all its events are
    known to be fine.
    """
    checkpoint_dir_of(statuses)
    statuses = statuses.checkpoint(eager=True)
    while not statuses.where(F.col("accepted").isNull()).isEmpty():
        states = _event_states(events, statuses)
        per_batch = states.groupBy("batch_id").agg(
            F.max(_bad_events(F.col("kind"))).alias("_bad"),
            F.min(F.col("_hit") | F.col("_known")).alias("_settled"),
        )
        open_ = statuses.where(F.col("accepted").isNull()).select("batch_id")
        step = open_.join(per_batch, "batch_id", "left")
        bad = F.coalesce(F.col("_bad"), F.lit(False))
        settled = F.coalesce(F.col("_settled"), F.lit(True))
        new = step.select("batch_id", F.when(bad, F.lit(False)).when(settled, F.lit(True)).alias("accepted"))
        statuses = statuses.where(F.col("accepted").isNotNull()).unionByName(new).checkpoint(eager=True)
    return statuses


def judge_batches(t: OrderTables, batches: DataFrame, keys=None) -> tuple[DataFrame, DataFrame]:
    """Judge every batch; return (outcomes, accepted tuples).

    outcomes: batch_id, target, n_rows, accepted, n_bad_rows (one per batch).
    accepted tuples: batch_id, seq, target, fields, _at of accepted batches.
    ``keys`` looks up stored keys (default: the tables ``t`` themselves).
    Runs eagerly (the fixpoint loop checkpoints the status table).
    """
    checkpoint_dir_of(batches)
    keys = keys or StoredKeys(t)
    # The tuples, their facts and the key events are read several times, the
    # last in every round of the fixpoint; freeze each once.  Own keys and
    # referenced ones are looked up together, in one pass over each table.
    tuples = typed_tuples(batches).checkpoint(eager=True)
    references = _references(tuples)
    own = tuples.where(F.col("key").isNotNull()).select(F.col("target").alias("table"), "key")
    asked = own.unionByName(references.select(F.col("parent").alias("table"), F.col("value").alias("key")))
    present = keys.present(asked).checkpoint(eager=True)
    facts = judged_tuples(tuples, present).checkpoint(eager=True)
    parents = present.select(F.col("table").alias("parent"), F.col("key").alias("value"))
    unresolved = references.join(parents, ["parent", "value"], "left_anti").checkpoint(eager=True)
    events = _key_events(facts, unresolved).checkpoint(eager=True)

    init = facts.groupBy("batch_id").agg(F.max(F.col("bad_alone")).alias("_bad")).select(
        "batch_id", F.when(F.col("_bad"), F.lit(False)).alias("accepted")
    )
    statuses = _resolve(init, events)

    states = _event_states(events, statuses).where(_bad_events(F.col("kind")))
    collided = states.where(F.col("kind") == "occ").select("batch_id", "seq")
    unmet = (
        states.where(F.col("kind") == "req")
        .select("batch_id", F.col("space").alias("parent"), F.col("key").alias("value"))
        .join(unresolved, ["batch_id", "parent", "value"])
        .select("batch_id", "seq")
    )
    late_bad = collided.unionByName(unmet).distinct().select("batch_id", "seq", F.lit(True).alias("_late"))
    judged = facts.join(late_bad, ["batch_id", "seq"], "left").withColumn(
        "_tuple_bad", F.col("bad_alone") | F.coalesce(F.col("_late"), F.lit(False))
    )
    outcomes = (
        judged.groupBy("batch_id")
        .agg(
            F.first("target").alias("target"),
            F.count(F.lit(1)).cast("int").alias("n_rows"),
            F.sum(F.col("_tuple_bad").cast("int")).cast("int").alias("n_bad_rows"),
        )
        .join(statuses, "batch_id")
        .select(*OUTCOME_COLUMNS)
    )
    accepted = judged.join(statuses.where(F.col("accepted")).select("batch_id"), "batch_id", "left_semi").select(
        "batch_id", "seq", "target", "fields", "_at"
    )
    return outcomes, accepted


def typed_rows(accepted: DataFrame, target: str) -> DataFrame:
    """Accepted tuples of ``target`` as rows of the target table's schema."""
    rows = accepted.where(F.col("target") == target)
    return rows.select(*typed_fields(F.col("fields"), target))


def batch_outcomes(t: OrderTables, batches: DataFrame) -> DataFrame:
    """batch_id, target, n_rows, accepted, n_bad_rows for every batch."""
    return judge_batches(t, batches)[0]


def applied_tables(t: OrderTables, batches: DataFrame) -> OrderTables:
    """The tables with every accepted batch appended (typed)."""
    _, accepted = judge_batches(t, batches)
    out = t
    for target in TARGETS:
        out = out.with_table(target, t.table(target).unionByName(typed_rows(accepted, target)))
    return out
