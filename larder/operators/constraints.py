"""Declarative not-null, check, unique and foreign-key constraints for any DataFrame.

Parquet enforces none of these. A single query validates any number of rules and tables: one scan
emits a record per row for each of its table's rules, and the records from all tables are
aggregated together. As in SQL, a condition that evaluates to null passes, and keys containing
a null are not checked.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, get, lit

from larder.operators.joins import union_all


class ConstraintViolation(Exception):
    """Raised when at least one rule is violated. `violations` maps each failed rule to its violation count."""

    def __init__(self, violations: dict[str, int]):
        super().__init__(
            "Broken rules: "
            + ", ".join(f"{rule} ({n})" for rule, n in sorted(violations.items()))
        )
        self.violations = violations


@dataclass(frozen=True)
class Check:
    """Every row must satisfy the SQL `condition`. Violations are counted per row."""

    name: str
    condition: str


@dataclass(frozen=True)
class Unique:
    """Rows must be unique on `columns`. Violations are counted per distinct key.

    When validating a subset of a table, set `table` to the full table, including that subset.
    If filtering out superseded rows is expensive, `versions` can supply all row versions and the columns
    that identify a row. A key is not a duplicate if it is shared only by versions of the same row.
    """

    name: str
    columns: tuple[str, ...]
    table: DataFrame | None = None
    versions: tuple[DataFrame, tuple[str, ...]] | None = None


@dataclass(frozen=True)
class ForeignKey:
    """Every row must match a row in the parent `table` on `columns`. Violations are counted per row."""

    name: str
    columns: tuple[str, ...]
    table: DataFrame


Rule = Check | Unique | ForeignKey
ValidationTargets = Sequence[tuple[DataFrame, Sequence[Rule]]]


def not_null(name: str, *columns: str) -> Check:
    return Check(name, " AND ".join(f"{column} IS NOT NULL" for column in columns))


def non_negative(name: str, *columns: str) -> Check:
    return Check(name, " AND ".join(f"{column} >= 0" for column in columns))


def count_violations(targets: ValidationTargets) -> DataFrame:
    """Return `rule, checked_cnt, violation_cnt` for every rule in every (DataFrame, rules) pair."""
    rules = [rule for _, df_rules in targets for rule in df_rules]
    rule_ids = {rule: rule_id for rule_id, rule in enumerate(rules)}
    # Rules that look up the same columns of the same table share a key namespace and a single scan.
    lookups = dict.fromkeys(
        (rule.table, rule.columns) for rule in rules if not isinstance(rule, Check)
    )
    namespaces = {lookup_key: namespace for namespace, lookup_key in enumerate(lookups)}

    def rule_to_sql(rule: Rule) -> str:
        if isinstance(rule, Check):
            fields = f"0L AS key_1, 0L AS key_2, true AS applies, NOT ({rule.condition}) AS broken"
        else:
            key = ", ".join(
                _hash_key(namespaces[rule.table, rule.columns], rule.columns)
            )
            fields = f"{key}, {not_null('', *rule.columns).condition} AS applies, false AS broken"
        return f"struct({rule_ids[rule]} AS rule_no, {fields})"

    def is_rule_type(rule_type: type) -> str:
        return f"rule_no IN (-1{''.join(f', {rule_ids[rule]}' for rule in rules if isinstance(rule, rule_type))})"

    key_stats = (
        union_all(
            df.selectExpr(f"inline(array({', '.join(map(rule_to_sql, df_rules))}))")
            for df, df_rules in targets
        )
        .where("applies")
        .groupBy("rule_no", "key_1", "key_2")
        .agg(F.expr("count(*) AS row_cnt"), F.expr("count_if(broken) AS broken_cnt"))
    )
    ref_keys = [
        df.selectExpr(*_hash_key(namespace, key))
        for (df, key), namespace in namespaces.items()
        if df is not None
    ]
    if ref_keys:
        ref_counts = (
            union_all(ref_keys)
            .groupBy("key_1", "key_2")
            .agg(F.expr("count(*) AS known_cnt"))
        )
        key_stats = key_stats.join(ref_counts, ["key_1", "key_2"], "left")
    else:
        key_stats = key_stats.selectExpr("*", "bigint(NULL) AS known_cnt")

    results = key_stats.selectExpr(
        "rule_no",
        f"if({is_rule_type(Unique)}, 1, row_cnt) AS checked",
        f"""CASE WHEN {is_rule_type(Unique)} THEN if(greatest(row_cnt, known_cnt) > 1, 1, 0)
                 WHEN {is_rule_type(ForeignKey)} THEN if(known_cnt IS NULL, row_cnt, 0)
                 ELSE broken_cnt END AS violations""",
    )
    zero_counts = results.sparkSession.range(0, len(rules), 1, 1).selectExpr(
        "int(id)", "0L", "0L"
    )
    rule_names = from_json(
        lit(json.dumps([rule.name for rule in rules])), "array<string>"
    )
    return (
        results.union(zero_counts)
        .groupBy("rule_no")
        .agg(
            F.expr("sum(checked) AS checked_cnt"),
            F.expr("sum(violations) AS violation_cnt"),
        )
        .select(
            get(rule_names, "rule_no").alias("rule"), "checked_cnt", "violation_cnt"
        )
    )


def enforce_constraints(targets: ValidationTargets) -> None:
    """Raise `ConstraintViolation` if any rule is violated. Collects at most one row per rule.

    Violations are counted only if a pre-check that shuffles far less data finds a potential violation.
    """
    if not _find_potential_violations(targets).count():
        return
    failed_rules = count_violations(targets).where("violation_cnt > 0").collect()
    if failed_rules:
        raise ConstraintViolation({row.rule: row.violation_cnt for row in failed_rules})


def _find_potential_violations(targets: ValidationTargets) -> DataFrame:
    """Return at least one row if any rule is violated. False positives occur only on 64-bit hash collisions."""
    conditions = defaultdict(list)
    unique_fields = defaultdict(list)
    fk_fields = defaultdict(list)
    namespaces = {}
    for rule_id, (df, rule) in enumerate(
        (df, rule) for df, rules in targets for rule in rules
    ):
        if isinstance(rule, Check):
            conditions[df].append(f"NOT ({rule.condition})")
            continue
        applies = f"{not_null('', *rule.columns).condition} AS applies"
        if isinstance(rule, Unique):
            table, id_columns = rule.versions or (
                df if rule.table is None else rule.table,
                (),
            )
            id_hash = (
                f"xxhash64({_cast_to_strings(id_columns)})"
                if id_columns
                else "bigint(NULL)"
            )
            unique_fields[table].append(
                f"xxhash64({rule_id}, {_cast_to_strings(rule.columns)}) AS key, {id_hash} AS owner, {applies}"
            )
            continue
        is_new_parent = (rule.table, rule.columns) not in namespaces
        key = ", ".join(
            _hash_key(
                namespaces.setdefault((rule.table, rule.columns), rule_id), rule.columns
            )
        )
        fk_fields[df].append(f"{key}, false AS is_parent, {applies}")
        if is_new_parent:
            fk_fields[rule.table].append(f"{key}, true AS is_parent, {applies}")

    candidates = [
        df.where(" OR ".join(predicates)) for df, predicates in conditions.items()
    ]
    if unique_fields:
        # Repartition first: map-side aggregation does not help when keys are expected to be unique.
        keys = (
            _explode_applicable_fields(unique_fields).repartition("key").groupBy("key")
        )
        is_duplicate = F.expr(
            "count(*) > 1 AND (min(owner) = max(owner)) IS NOT TRUE AS is_shared"
        )
        candidates.append(keys.agg(is_duplicate).where("is_shared"))
    if fk_fields:
        keys = _explode_applicable_fields(fk_fields).groupBy("key_1", "key_2")
        candidates.append(
            keys.agg(F.expr("max(is_parent) AS has_parent")).where("NOT has_parent")
        )
    return union_all(df.selectExpr("true AS is_suspect") for df in candidates)


def _explode_applicable_fields(
    fields_by_df: Mapping[DataFrame, Sequence[str]],
) -> DataFrame:
    """Emit one row per input row and field list where `applies` is true, scanning each table once."""
    structs_by_df = {
        df: ", ".join(f"struct({expr})" for expr in exprs)
        for df, exprs in fields_by_df.items()
    }
    exploded = union_all(
        df.selectExpr(f"inline(array({structs}))")
        for df, structs in structs_by_df.items()
    )
    return exploded.where("applies").drop("applies")


def _hash_key(namespace: int, columns: Sequence[str]) -> list[str]:
    """Return SQL expressions that hash a key to 128 bits, so all tables share one narrow shuffle schema."""
    return [
        f"xxhash64({part}, {namespace}, {_cast_to_strings(columns)}) AS key_{part}"
        for part in (1, 2)
    ]


def _cast_to_strings(columns: Sequence[str]) -> str:
    return ", ".join(f"string({column})" for column in columns)
