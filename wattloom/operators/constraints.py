"""Declarative data quality checks over any set of tables.

A whole suite costs one scan per table and one shuffle. Each table emits the values its checks need,
and these are counted per check and value with map-side partial aggregation. Foreign keys are validated
by grouping parent keys with child values in that same aggregation, which avoids a join and is
unaffected by key skew.

Integer keys are pre-screened with bitmaps instead of being shuffled individually: each sets one bit of a
64-bit word, and a word with fewer set bits than rows indicates a duplicate. Only then is the key column
rescanned to identify the duplicate values.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    equal_null,
    inline,
    isnotnull,
    isnull,
    struct,
    timestamp_micros,
    when,
)
from pyspark.sql.types import IntegralType, TimestampType

from wattloom.domain import TimeWindow
from wattloom.functions import times
from wattloom.functions.columns import all_of
from wattloom.operators.reshape import union_all
from wattloom.schemas import INT, LONG, TEXT, nullable_struct
from wattloom.session import pin, create_literal_df

# These tests count distinct violating values; the others count rows.
_COUNTED_BY_VALUE = ("unique", "accepted_values")
_EVIDENCE_SCHEMA = nullable_struct(
    check_no=INT, value=TEXT, weight=INT, word=LONG, bit=LONG
)


@dataclass(frozen=True)
class Check:
    """A data quality check on ``target``, given as ``table.column``. Nulls violate only ``not_null``."""

    test: str
    target: str
    is_suspect: Callable[[Column], Column] = isnotnull
    parent: str | None = None

    @property
    def name(self) -> str:
        return f"{self.test}({self.target})"


def unique(target: str) -> Check:
    """Check that ``target`` has no duplicate values. Use ``table.a+b`` for a composite key."""
    return Check("unique", target)


def not_null(target: str) -> Check:
    return Check("not_null", target, isnull)


def key(target: str) -> list[Check]:
    return [unique(target), not_null(target)]


def relationships(target: str, parent: str) -> Check:
    """Check referential integrity: every value must exist in the ``parent`` column."""
    return Check("relationships", target, parent=parent)


def accepted_values(target: str, values: Sequence) -> Check:
    return Check("accepted_values", target, lambda value: ~value.isin(*values))


def accepted_range(target: str, min_value: float, max_value: float) -> Check:
    return Check(
        "accepted_range", target, lambda value: ~value.between(min_value, max_value)
    )


def non_negative(target: str) -> Check:
    return Check("non_negative", target, lambda value: value < 0)


def within_window(target: str, window: TimeWindow) -> Check:
    return Check("within_window", target, lambda value: ~times.within(value, window))


def _parse_table_name(target: str) -> str:
    return target.partition(".")[0]


def _parse_column_names(target: str) -> list[str]:
    return target.partition(".")[2].split("+")


def _value(target: str) -> Column:
    columns = _parse_column_names(target)
    return (
        col(columns[0])
        if len(columns) == 1
        else when(all_of(map(isnotnull, columns)), struct(*columns))
    )


def _is_timestamp(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType == TimestampType()


def _is_integer_key(tables: Mapping[str, DataFrame], check: Check) -> bool:
    first_field = tables[_parse_table_name(check.target)].schema[
        _parse_column_names(check.target)[0]
    ]
    return check.test == "unique" and isinstance(first_field.dataType, IntegralType)


def _canonical_string_sql(df: DataFrame, target: str) -> str:
    """Return SQL that encodes the value as an unambiguous string, independent of the session time zone."""
    parts = [
        f"unix_micros({name})" if _is_timestamp(df, name) else name
        for name in _parse_column_names(target)
    ]
    if len(parts) == 1:
        return f"string({parts[0]})"
    return " || '+' || ".join(
        f"replace(replace(string({part}), '%', '%25'), '+', '%2B')" for part in parts
    )


def _cell(
    check_no: int,
    value: str = "string(NULL)",
    weight: int = 1,
    word: str = "0L",
    bit: str = "1L",
) -> Column:
    """Build an ``_EVIDENCE_SCHEMA`` struct. ``weight`` is 1 for a candidate violation and 0 for a parent key."""
    fields = zip((check_no, value, weight, word, bit), _EVIDENCE_SCHEMA.names)
    return F.expr(f"struct({', '.join(f'{expr} AS {name}' for expr, name in fields)})")


def _screening_evidence(check_no: int, target: str) -> Column:
    """Build the bitmap entry for an integer key. Hash collisions cause only false positives, which the rescan removes."""
    first_col, *other_cols = _parse_column_names(target)
    word = f"xxhash64({', '.join([f'shiftright({first_col}, 6)', *other_cols])})"
    return _cell(check_no, word=word, bit=f"shiftleft(1L, int({first_col} & 63))")


def _build_evidence_columns(
    table_name: str, df: DataFrame, checks: Sequence[Check], screened: Collection[Check]
) -> list[Column]:
    """Build the structs that each row emits for the checks involving its table."""
    entries = []
    for check_no, check in enumerate(checks):
        target = check.target
        if _parse_table_name(target) == table_name:
            entry = (
                _screening_evidence(check_no, target)
                if check in screened
                else _cell(check_no, _canonical_string_sql(df, target))
            )
            entries.append(when(check.is_suspect(_value(target)), entry))
        if check.parent and _parse_table_name(check.parent) == table_name:
            entries.append(
                _cell(check_no, _canonical_string_sql(df, check.parent), weight=0)
            )
    return entries


def _find_violations(
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    screened: Collection[Check] = (),
) -> DataFrame:
    """Return the violating values with their check and row count. The value is null for ``screened`` checks."""
    spark = next(iter(tables.values())).sparkSession
    evidence_dfs = [create_literal_df(spark, [], _EVIDENCE_SCHEMA)]
    for table_name, df in tables.items():
        if entries := _build_evidence_columns(table_name, df, checks, screened):
            evidence_dfs.append(df.select(inline(array(*entries))))
    value_counts = (
        union_all(evidence_dfs)
        .filter("check_no IS NOT NULL")
        .groupBy("check_no", "value", "word")
        .agg(
            F.sum("weight").alias("n_rows"),
            F.min("weight").alias("lacks_parent"),
            bit_or("bit").alias("bits"),
        )
    )
    checks_df = create_literal_df(
        spark,
        [(check_no, check.test, check.target) for check_no, check in enumerate(checks)],
        "check_no int, test string, target string",
    )
    return (
        value_counts.join(broadcast(checks_df), "check_no")
        .filter("lacks_parent = 1 AND (test <> 'unique' OR n_rows > bit_count(bits))")
        .select("test", "target", "value", "n_rows")
    )


def _find_exact_violations(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    screened = [check for check in checks if _is_integer_key(tables, check)]
    if not screened:
        return _find_violations(tables, checks)
    violations = pin(_find_violations(tables, checks, screened))
    needs_recheck = F.expr("test = 'unique' AND value IS NULL")
    rechecks = [
        unique(target)
        for (target,) in violations.filter(needs_recheck)
        .select("target")
        .distinct()
        .collect()
    ]
    return (
        violations.filter(~needs_recheck).unionByName(
            _find_violations(tables, rechecks)
        )
        if rechecks
        else violations
    )


def find_violating_values(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per test, target and violating value (as a string), with its row count."""
    targets = {
        target for check in checks for target in (check.target, check.parent) if target
    }
    if unknown_tables := set(map(_parse_table_name, targets)) - set(tables):
        raise KeyError(f"checks name unknown tables: {sorted(unknown_tables)}")
    timestamp_cols = {
        f"{table}.{name}"
        for table, df in tables.items()
        for name in df.columns
        if _is_timestamp(df, name)
    }
    iso_timestamp = times.iso_text(timestamp_micros(col("value").try_cast("long")))
    display_value = when(
        col("target").isin(targets & timestamp_cols), iso_timestamp
    ).otherwise(col("value"))
    return _find_exact_violations(tables, checks).select(
        "test", "target", display_value.alias("offending_value"), "n_rows"
    )


def count_failures(violations: DataFrame, checks: Sequence[Check]) -> dict[Check, int]:
    """Return the failure count for each check, given the result of ``find_violating_values``."""
    n_failures = F.sum(
        when(col("test").isin(*_COUNTED_BY_VALUE), 1).otherwise(col("n_rows"))
    )
    counts = {
        (test, target): n
        for test, target, n in violations.groupBy("test", "target")
        .agg(n_failures)
        .collect()
    }
    return {check: counts.get((check.test, check.target), 0) for check in checks}


def find_violating_rows(tables: Mapping[str, DataFrame], check: Check) -> DataFrame:
    """Return the full rows that violate ``check``."""
    df = tables[_parse_table_name(check.target)]
    violations = _find_exact_violations(tables, [check]).selectExpr(
        "value AS _offending"
    )
    candidates = df.filter(check.is_suspect(_value(check.target)))
    return candidates.join(
        violations,
        equal_null(F.expr(_canonical_string_sql(df, check.target)), "_offending"),
        "left_semi",
    )
