"""Dimension tables: bootstrap from snapshots, then replay of the change log.

``bootstrap`` types a full snapshot of a source table.  ``typed_dimension_changes``
routes and types the table's changes.  ``synced`` replays the usable changes
over the snapshot in ``seq`` order: insert and update replace the whole row of
their key or add it, delete removes it, other event types are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.functions.numbers import parse_typed
from emporia.operators.changes import (
    REASON, evaluated_once, field_problem, map_text, route_by_table, type_changes, usable,
)
from emporia.operators.replay import DELETED, change_rows, latest_by_key, replay, snapshot_rows
from emporia.schemas import DELETE_EVENT, UPSERT_EVENTS, DimensionSpec

APPLIED_EVENTS = (*UPSERT_EVENTS, DELETE_EVENT)


def bootstrap(snapshot: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The dimension as loaded from a full snapshot, every row kept.

    A null number becomes 0; a number published as text is rendered in
    decimal ("0" when null); text is copied unchanged, nulls kept.
    """
    source_types = {f.name: f.dataType for f in snapshot.schema.fields}
    cols = []
    for f in spec.fields:
        src = F.col(f.name)
        numeric_source = not isinstance(source_types[f.name], T.StringType)
        if f.type == "string":
            value = F.coalesce(src.cast("string"), F.lit("0")) if numeric_source else src
        elif f.type == "double":
            value = F.coalesce(src.cast("double"), F.lit(0.0))
        else:
            value = F.coalesce(src.cast(f.type), F.lit(0).cast(f.type))
        cols.append(value.alias(f.name))
    return snapshot.select(*cols)


def typed_dimension_changes(changes: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Insert, update and delete changes of the dimension's source table, typed."""
    routed = route_by_table(changes, spec.source_table).where(
        F.col("eventType").isin(list(APPLIED_EVENTS)))
    return type_changes(routed, spec.fields, spec.key)


def applied_rows(typed: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Usable changes in the replay layout (seq, _deleted, columns...)."""
    return change_rows(usable(typed), spec.columns, F.col("eventType") == DELETE_EVENT)


def synced(snapshot_dim: DataFrame, changes: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The dimension after applying every usable change of the log to the snapshot."""
    typed = typed_dimension_changes(changes, spec)
    candidates = snapshot_rows(snapshot_dim, spec.columns).unionByName(applied_rows(typed, spec))
    return replay(candidates, spec.key).select(*spec.columns)


def dimension_rejects(changes: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Changes of the dimension that were skipped, with the reason."""
    typed = typed_dimension_changes(changes, spec)
    return typed.where(F.col(REASON).isNotNull()).select(
        "seq", "tableName", "eventType", F.col(REASON).alias("reason"))


def latest_changes(changes: DataFrame, specs: Sequence[DimensionSpec]) -> DataFrame:
    """The newest usable change of every key of several source tables, from one pass over the log.

    Returns ``source, key, seq, _deleted, texts``: the map's text for each field
    of the row's own table, in order.  A change is judged by its table's rules
    before it competes; values are typed only once a key's newest row is known.
    """
    routed = route_by_table(changes, [spec.source_table for spec in specs]).where(F.col("eventType").isin(*APPLIED_EVENTS))

    def by_table(value: Callable[[DimensionSpec], F.Column]) -> F.Column:
        chosen = F
        for spec in specs:
            chosen = chosen.when(F.col("tableName") == spec.source_table, value(spec))
        return chosen

    def text(k: int) -> F.Column:
        return by_table(lambda spec: map_text(spec.fields[k].name) if k < len(spec.fields) else F.lit(None).cast("string"))

    width = max(len(spec.fields) for spec in specs)
    raw = evaluated_once(routed, ["seq", "tableName", "eventType"], F.struct(*(text(k).alias(f"t{k}") for k in range(width))), "texts")

    def problem(spec: DimensionSpec) -> F.Column:
        found = [field_problem(F.col(f"texts.t{k}"), parse_typed(F.col(f"texts.t{k}"), f.type), f) for k, f in enumerate(spec.fields)]
        others = [p for p, f in zip(found[1:], spec.fields[1:]) if f.numeric]
        return F.when(F.col("eventType") == DELETE_EVENT, found[0]).otherwise(F.coalesce(*found[:1], *others, F.lit(None)))

    key = by_table(lambda spec: parse_typed(F.col("texts.t0"), spec.fields[0].type).cast("string"))
    usable_rows = raw.where(by_table(problem).isNull()).select(
        F.col("tableName").alias("source"), key.alias("key"), "seq", (F.col("eventType") == DELETE_EVENT).alias(DELETED), "texts")
    return latest_by_key(usable_rows, ["source", "key"], "seq")


def synced_together(snapshots: dict[str, DataFrame], changes: DataFrame, specs: Sequence[DimensionSpec]) -> dict[str, DataFrame]:
    """Several dimensions after all usable changes, from one replay of the log that they share.

    Each dimension is a slice of the replay.  The slices are cut behind a
    generator, so that their filters stay out of the shared part and Spark runs
    it once for all of them.
    """
    latest = latest_changes(changes, specs)
    latest = evaluated_once(latest, [], F.struct(*latest.columns), "row").select("row.*")
    out = {}
    for spec in specs:
        typed = [parse_typed(F.col(f"texts.t{k}"), f.type).alias(f.name) for k, f in enumerate(spec.fields)]
        newest = latest.where(F.col("source") == spec.source_table).select("seq", DELETED, *typed)
        candidates = snapshot_rows(snapshots[spec.name], spec.columns).unionByName(newest)
        out[spec.name] = replay(candidates, spec.key).select(*spec.columns)
    return out


class Dimensions:
    """Bootstrap and synced dimension tables of one set of raw tables."""

    def __init__(self, tables):
        self.tables = tables

    def bootstrap(self, spec: DimensionSpec) -> DataFrame:
        return bootstrap(self.tables(spec.snapshot_table), spec)

    def synced(self, *specs: DimensionSpec) -> DataFrame | list[DataFrame]:
        """One dimension, or several from one replay of the change log.

        The replay of a single dimension reads only its own table's changes.
        """
        changes = self.tables("row_changes")
        if len(specs) == 1:
            return synced(self.bootstrap(specs[0]), changes, specs[0])
        together = synced_together({spec.name: self.bootstrap(spec) for spec in specs}, changes, specs)
        return [together[spec.name] for spec in specs]
