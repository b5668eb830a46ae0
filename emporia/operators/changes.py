"""Routing and typing of the database change log.

A change row is ``(seq, tableName, eventType, executeTime, columns)`` where
``columns`` maps column names to text.  Routing is an exact, case-sensitive
match on the table name.  Typing projects the map to typed columns and names
the first field that stops a row from being used, instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.functions.numbers import parse_typed
from emporia.schemas import DELETE_EVENT, Field

CHANGE_COLUMNS = ("seq", "tableName", "eventType", "executeTime", "columns")
REASON = "reject_reason"


def route_by_table(changes: DataFrame, tables: str | Iterable[str]) -> DataFrame:
    """Changes of one source table or a set of them (exact, case-sensitive)."""
    names = [tables] if isinstance(tables, str) else list(tables)
    if len(names) == 1:
        return changes.where(F.col("tableName") == names[0])
    return changes.where(F.col("tableName").isin(names))


def inserts_only(changes: DataFrame) -> DataFrame:
    """Only inserts, so that downstream sums count each fact once."""
    return changes.where(F.col("eventType") == "insert")


def map_text(name: str, columns: str = "columns") -> Column:
    """The change map's text for ``name``; null when the column is absent."""
    return F.try_element_at(F.col(columns), F.lit(name))


# Above this many fields, the map is read in one pass instead of key by key:
# each map lookup scans the keys, so many lookups per row cost more than
# rendering the map once and reading it back with a fixed schema.
ONE_PASS_FIELDS = 8


def select_map_texts(df: DataFrame, keep: Sequence[str], names: Sequence[str], prefix: str = "",
                     columns: str = "columns") -> DataFrame:
    """``keep`` columns plus the map's text for each of ``names`` (null when absent) as ``prefix + name``."""
    keep = list(keep)
    if len(names) <= ONE_PASS_FIELDS:
        return df.select(*keep, *[map_text(n, columns).alias(prefix + n) for n in names])
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    # The record is its own column, so it is built once per row, not once per field.
    record = df.select(*keep, F.from_json(F.to_json(F.col(columns)), schema).alias("_record"))
    return record.select(*keep, *[F.col("_record")[n].alias(prefix + n) for n in names])


def field_problem(raw: Column, parsed: Column, field: Field) -> Column:
    """Why a field stops a change from being used: missing, or present but invalid."""
    if field.type == "string":
        return F.when(raw.isNull(), F.lit(f"missing {field.name}"))
    return (
        F.when(raw.isNull(), F.lit(f"missing {field.name}"))
        .when(parsed.isNull(), F.lit(f"invalid {field.name}"))
    )


def type_changes(
    changes: DataFrame,
    fields: Sequence[Field],
    key: str,
    keep: Sequence[str] = ("seq", "tableName", "eventType", "executeTime"),
) -> DataFrame:
    """Typed columns of each change plus ``reject_reason``.

    A delete needs only a valid key.  Any other change needs a valid key and a
    valid value for every numeric field.  A text key only has to be present.
    ``reject_reason`` names the first bad field and is null for a usable row.
    Values that do not parse are null in the typed columns.

    The work is staged: map texts are looked up once, parsed once, and the
    reason reads the results, so no lookup or parse is evaluated twice per row.
    """
    keep = list(keep)
    raw_name = {f.name: f"_raw_{f.name}" for f in fields}
    raw = select_map_texts(changes, keep, [f.name for f in fields], prefix="_raw_")
    parsed = raw.select(
        *keep, *raw_name.values(),
        *[parse_typed(F.col(raw_name[f.name]), f.type).alias(f.name) for f in fields])
    problems = {f.name: field_problem(F.col(raw_name[f.name]), F.col(f.name), f) for f in fields}
    key_problem = problems[key]
    field_problems = [problems[f.name] for f in fields if f.numeric and f.name != key]
    reason = (
        F.when(F.col("eventType") == DELETE_EVENT, key_problem)
        .otherwise(F.coalesce(key_problem, *field_problems) if field_problems else key_problem)
    )
    typed = F.struct(*[F.col(f.name) for f in fields], reason.alias(REASON))
    return evaluated_once(parsed, keep, typed, "_typed").select(*keep, "_typed.*")


def evaluated_once(df: DataFrame, keep: Sequence[str], value: Column, name: str) -> DataFrame:
    """``keep`` plus ``value`` as column ``name``, computed once per row.

    Catalyst pushes a filter below the projections that define the columns it
    tests, substituting their full expressions; a filter on the reject reason
    would then re-run every lookup and parse it depends on.  A generator is a
    boundary filters are not pushed through, so the value is produced by
    exploding a one-element array.
    """
    return df.select(*keep, F.explode(F.array(value)).alias(name))


def usable(typed: DataFrame) -> DataFrame:
    return typed.where(F.col(REASON).isNull())


def rejected(typed: DataFrame) -> DataFrame:
    return typed.where(F.col(REASON).isNotNull())


class RejectedInput(ValueError):
    """Raised in fail-fast mode when an input row cannot be used."""


def fail_on_rejects(rejects: DataFrame, what: str) -> None:
    """Fail-fast mode: raise with the first rejected row instead of quarantining it.

    Reads at most one row, so it stops at the first reject it finds.
    """
    first = rejects.limit(1).collect()
    if first:
        raise RejectedInput(f"{what}: {first[0].asDict()}")
