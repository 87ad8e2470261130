"""Load the star schema from staging.

There are two load policies. `build_star` quarantines rows that violate a constraint and loads the
rest. `load_star_if_valid` is all-or-nothing. Both follow write-audit-publish: the tables are
written, validated as stored, and only then published atomically.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit

from kerbside.functions.aggregates import decimal_sum
from kerbside.functions.columns import alias_expressions
from kerbside.functions.measures import fact_overflow_conditions
from kerbside.operators.columns import (
    drop_null_keys,
    union_by_name,
    union_with_label,
    summarise,
    unpivot_columns,
)
from kerbside.operators.constraints import (
    ConstraintError,
    any_null_sql,
    find_invalid_keys,
    key_coverage,
)
from kerbside.operators.joins import count_hot_keys, join_sparse_lookup, join_on
from kerbside.operators.versions import IncomingKeys, filter_by_incoming_keys
from kerbside.plans import star
from kerbside.plans.star import (
    DIM_DRIVERS,
    DIMENSION_KEYS,
    FACT,
    HOT_KEYS,
    RIDE_DIMENSION_KEYS,
)
from kerbside.plans.view import refresh_views
from kerbside.rules import GEOGRAPHY, PROMO_RULES, Geography, PromoRules
from kerbside.session import run_concurrently
from kerbside.sources.scratch import materialize, checkpoint, scratch_scope
from kerbside.sources.store import Partitioning, TableStore

REJECTED_RIDES = "rejected_rides"
REJECTED_DRIVERS = "rejected_drivers"
OVERSIZED_MEASURES = "oversized_measures"
STAR_TABLES = (*DIMENSION_KEYS, REJECTED_DRIVERS, FACT, REJECTED_RIDES)

# Columns reported for a rejected ride. The others are stored too, so the ride can be reprocessed.
REJECTION_COLUMNS = (
    "ride_id",
    "driver_id",
    "city",
    "date",
    "fare",
    "promo_code",
    "reasons",
)

# Adds a shuffle to the load, but lets date filters and compaction skip monthly partitions.
BY_MONTH = Partitioning("ride_month", "year(date) * 100 + month(date)")


def write_drivers(store: TableStore, drivers: DataFrame) -> None:
    """Write the driver dimension and quarantine drivers with a null name."""
    store.after_commit(refresh_views)
    rejected_df = drivers.filter("name IS NULL").withColumn("reasons", lit("null_name"))
    run_concurrently(
        store.spark,
        lambda: store.replace(DIM_DRIVERS, star.dim_drivers(drivers)),
        lambda: store.replace(REJECTED_DRIVERS, rejected_df),
    )


def read_all_drivers(store: TableStore) -> DataFrame:
    """Read all stored drivers, including quarantined ones."""
    return union_by_name(store.read(name) for name in (DIM_DRIVERS, REJECTED_DRIVERS))


def quarantine_rides(
    store: TableStore, rides: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Quarantine and return invalid staged rides, excluding any already in the fact table."""
    checked_df = star.with_rejection_reasons(rides, drivers)
    if FACT in store:
        checked_df = join_on(
            checked_df, store.read(FACT).select("ride_id"), ["ride_id"], "left_anti"
        )
    return _write_rejected_rides(store, checked_df)


def _write_rejected_rides(
    store: TableStore, checked_df: DataFrame, partitioning: Partitioning | None = None
) -> DataFrame:
    """Quarantine and return the rides flagged by `star.with_rejection_reasons`."""
    other_columns = [
        name for name in checked_df.columns if name not in REJECTION_COLUMNS
    ]
    rejected_df = checked_df.filter("reasons != ''").select(
        *REJECTION_COLUMNS, *other_columns
    )
    return store.replace(REJECTED_RIDES, rejected_df, partitioning)


def write_rides(
    store: TableStore,
    rides: DataFrame,
    drivers: DataFrame,
    rules: PromoRules = PROMO_RULES,
    partitioning: Partitioning | None = None,
) -> None:
    """Write each staged ride to the fact or quarantine table, and record measure overflows."""
    checked_df = star.with_rejection_reasons(rides, drivers)
    run_concurrently(
        store.spark,
        lambda: _write_fact(
            store, checked_df.filter("reasons = ''"), rules, partitioning
        ),
        lambda: _write_rejected_rides(store, checked_df, partitioning),
    )


def _write_fact(
    store: TableStore,
    valid_df: DataFrame,
    rules: PromoRules,
    partitioning: Partitioning | None,
) -> None:
    store.after_commit(refresh_views)
    fact = store.replace(FACT, star.fact_rides(valid_df, rules), partitioning)
    # A measure that overflows is stored as null, so only rides with a null measure are rechecked.
    overflow_candidates = fact.filter(
        any_null_sql(list(fact_overflow_conditions(rules)))
    )
    run_concurrently(
        store.spark,
        lambda: store.replace(
            OVERSIZED_MEASURES, star.oversized_measures(overflow_candidates, rules)
        ),
        lambda: store.replace(
            HOT_KEYS, count_hot_keys(fact, list(DIMENSION_KEYS.values()))
        ),
    )


def build_star(
    store: TableStore,
    rides: DataFrame,
    drivers: DataFrame,
    rules: PromoRules = PROMO_RULES,
    geography: Geography = GEOGRAPHY,
    partitioning: Partitioning | None = None,
    built_from: str | None = None,
) -> TableStore:
    """Build, validate and publish the star schema and quarantine tables, replacing existing ones.

    `built_from` is saved in the store's metadata as `star_built_from`.
    """
    with scratch_scope(store.spark):
        run_concurrently(
            store.spark,
            lambda: write_rides(store, rides, drivers, rules, partitioning),
            lambda: write_drivers(store, drivers),
        )
        # Every staged ride is now in the fact or quarantine table. Materialize the fact table's
        # dimension values once, since both the dimension build and validation need them.
        dimension_values = materialize(star.extract_dimension_values(store.read(FACT)))
        staged_keys = union_by_name(
            [
                dimension_values,
                store.read(REJECTED_RIDES).select(*RIDE_DIMENSION_KEYS.values()),
            ]
        )
        dimensions = star.build_ride_dimensions(staged_keys, rules, geography)
        run_concurrently(
            store.spark,
            *(partial(store.replace, name, df) for name, df in dimensions.items()),
        )
        validate(store, dimension_values)
    return store.commit(star_built_from=built_from)


def complete_star(
    store: TableStore,
    rides: DataFrame,
    drivers: DataFrame,
    rules: PromoRules = PROMO_RULES,
    geography: Geography = GEOGRAPHY,
    partitioning: Partitioning | None = None,
) -> TableStore:
    """Build, validate and publish missing star schema tables, consistent with the existing ones.

    Existing tables are not overwritten, so data merged from feeds is preserved.
    """
    missing_tables = [name for name in STAR_TABLES if name not in store]
    if not missing_tables:
        return store
    if len(missing_tables) == len(STAR_TABLES):
        return build_star(store, rides, drivers, rules, geography, partitioning)
    with scratch_scope(store.spark):
        if DIM_DRIVERS in missing_tables:
            write_drivers(store, drivers)
        if FACT in missing_tables:
            valid_df = star.filter_accepted_rides(rides, read_all_drivers(store))
            if REJECTED_RIDES in store:
                quarantined_ids = store.read(REJECTED_RIDES).selectExpr(
                    "ride_id", "true AS waits"
                )
                valid_df = join_sparse_lookup(
                    valid_df, quarantined_ids, ["ride_id"]
                ).filter("waits IS NULL")
            _write_fact(store, valid_df, rules, partitioning)
        if REJECTED_RIDES in missing_tables:
            quarantine_rides(store, rides, drivers)
        for name, df in star.build_ride_dimensions(rides, rules, geography).items():
            if name in missing_tables:
                store.replace(name, df)
    validate(store)
    return store.commit()


def find_integrity_violations(
    store: TableStore, dimension_values: DataFrame | None = None
) -> DataFrame:
    """Return one row per key that violates a constraint in the stored star schema tables.

    `rule` names the constraint, and `key_value` holds the offending key as a string. Each
    dimension's primary key and the foreign key referencing it are checked in a single aggregation.

    To avoid a scan, pass the fact table's `star.extract_dimension_values` as `dimension_values`.
    """
    tables = {name: store.read(name) for name in star.DECLARED_COLUMNS if name in store}
    return _find_violations(tables, dimension_values)


def _find_violations(
    tables: Mapping[str, DataFrame],
    dimension_values: DataFrame | None = None,
    only_used: bool = False,
) -> DataFrame:
    """Find constraint violations. `only_used` skips unreferenced cities, promo codes and dates."""

    def with_table_and_key(df: DataFrame, table: str, key: str) -> DataFrame:
        return df.withColumns(
            {"table_name": lit(table), "key_value": F.expr(f"string({key})")}
        )

    key_rule = """CASE WHEN n_parent > 1 OR (n_parent > 0 AND key_value IS NULL) THEN 'primary_key'
                       WHEN key_value IS NULL THEN 'required_in_fact'
                       WHEN n_parent = 0 THEN 'foreign_key' END"""
    checks = []
    fact = tables.get(FACT)
    drivers = tables.get(DIM_DRIVERS)
    if fact is not None:
        checks.append(
            (
                with_table_and_key(
                    find_invalid_keys(fact, ["ride_id"]), FACT, "ride_id"
                ),
                "'primary_key'",
            )
        )
    if drivers is not None:
        coverage = key_coverage(
            drivers.limit(0) if fact is None else fact, drivers, ["driver_id"]
        )
        null_name_df = drivers.filter("name IS NULL")
        checks.append(
            (with_table_and_key(coverage, DIM_DRIVERS, "driver_id"), key_rule)
        )
        checks.append(
            (
                with_table_and_key(null_name_df, DIM_DRIVERS, "driver_id"),
                "'name_required'",
            )
        )
    if any(name in tables for name in RIDE_DIMENSION_KEYS):
        coverage = _compute_ride_dimension_coverage(tables, dimension_values)
        checks.append(
            (coverage.filter("n_child > 0") if only_used else coverage, key_rule)
        )
    results = (
        df.selectExpr("table_name", f"{rule} AS rule", "key_value")
        for df, rule in checks
    )
    return union_by_name(results).filter("rule IS NOT NULL")


def _compute_ride_dimension_coverage(
    tables: Mapping[str, DataFrame], dimension_values: DataFrame | None
) -> DataFrame:
    """Compute city, promo and date `key_coverage` together, by `table_name` and `key_value`."""
    key_exprs = {
        name: f"string({key})"
        for name, key in RIDE_DIMENSION_KEYS.items()
        if name in tables
    }
    key_dfs = {
        name: tables[name].select(*alias_expressions(key_value=expr))
        for name, expr in key_exprs.items()
    }
    primary_keys = union_with_label("table_name", key_dfs)
    foreign_keys = primary_keys.limit(0)
    if FACT in tables:
        dimension_values = (
            star.extract_dimension_values(tables[FACT])
            if dimension_values is None
            else dimension_values
        )
        foreign_keys = dimension_values.filter(
            col("table_name").isin(*key_exprs)
        ).selectExpr(
            "table_name", f"coalesce({', '.join(key_exprs.values())}) AS key_value"
        )
    return key_coverage(foreign_keys, primary_keys, primary_keys.columns)


def validate(store: TableStore, dimension_values: DataFrame | None = None) -> None:
    """Raise `ConstraintError` if a star schema table violates a constraint or its declared schema.

    See `find_integrity_violations` for `dimension_values`.
    """
    for name, expected_schema in star.DECLARED_COLUMNS.items():
        if name in store and not expected_schema.items() <= store.columns(name).items():
            raise ConstraintError(
                f"{name}: declared {expected_schema}, but found {store.columns(name)}"
            )
    _raise_on_violations(find_integrity_violations(store, dimension_values))


def validate_rides(
    store: TableStore,
    changed_rides: DataFrame,
    incoming_keys: IncomingKeys | None = None,
) -> None:
    """Validate only the fact rows with a changed `ride_id` and the dimension rows they reference.

    Pass `incoming_keys`, the `get_incoming_keys` of `changed_rides`, to avoid recomputing them.
    """
    stored_keys = store.read(FACT).select(*star.FACT_KEYS)
    fact = materialize(
        filter_by_incoming_keys(stored_keys, changed_rides, ["ride_id"], incoming_keys)
    )
    tables = {
        name: drop_null_keys(store.read(name), [key])
        for name, key in DIMENSION_KEYS.items()
    }
    # Drivers can far outnumber a batch's rides, so filter out unreferenced ones before the shuffle.
    driver_ids = fact.select("driver_id").distinct()
    tables[DIM_DRIVERS] = join_on(
        tables[DIM_DRIVERS], driver_ids, ["driver_id"], "left_semi"
    )
    _raise_on_violations(_find_violations({FACT: fact, **tables}, only_used=True))


def _raise_on_violations(violations: DataFrame) -> None:
    group_keys = ["table_name", "rule"]
    failed_rules = summarise(
        violations, group_keys, n="count(*)", example="min(key_value)"
    ).collect()
    if failed_rules:
        details = (
            f"{r.table_name}: {r.rule} ({r.n} keys, such as {r.example!r})"
            for r in failed_rules
        )
        raise ConstraintError("; ".join(sorted(details)))


def build_constraint_report(
    rides: DataFrame, drivers: DataFrame, rules: PromoRules = PROMO_RULES
) -> DataFrame:
    """Count staged rows that violate each star schema rule. `load_allowed` is true if none do."""
    null_name_count = summarise(drivers, [], n="count_if(name IS NULL)").scalar()
    counts = summarise(
        star.with_driver_rejection_reason(rides, drivers),
        [],
        **{
            f"{key}_required": f"count_if({key} IS NULL)"
            for key in ("city", "promo_code", "date")
        },
        driver_exists=f"count_if(driver_fault = '{star.UNKNOWN_DRIVER}' OR driver_id IS NULL)",
        **{
            f"{name}_fits": count_if(overflows)
            for name, overflows in fact_overflow_conditions(rules).items()
        },
    ).select(*alias_expressions(driver_name_required=null_name_count), "*")
    wide_report = counts.withColumn("load_allowed", greatest(*counts.columns) == 0)
    report = unpivot_columns(wide_report, "rule", "n_violations", keep=["load_allowed"])
    return report.select("rule", "n_violations", "load_allowed")


def load_star_if_valid(
    store: TableStore,
    rides: DataFrame,
    drivers: DataFrame,
    rules: PromoRules = PROMO_RULES,
    geography: Geography = GEOGRAPHY,
    partitioning: Partitioning | None = None,
) -> DataFrame:
    """Build the star schema only if all staged rows are valid, and return the constraint report.

    A rejected load writes nothing, leaving any existing tables unchanged.
    """
    report = checkpoint(build_constraint_report(rides, drivers, rules))
    if report.first().load_allowed:
        build_star(store, rides, drivers, rules, geography, partitioning)
    return report


def count_table_rows(store: TableStore) -> DataFrame:
    """Count rows in each star schema and quarantine table, and sum fares in the two ride tables."""
    table_stats = {}
    for name in STAR_TABLES:
        fare_aggs = (
            {"total_fare": decimal_sum("fare")}
            if name in (FACT, REJECTED_RIDES)
            else {}
        )
        table_stats[name] = summarise(
            store.read(name), [], n_rows="count(*)", **fare_aggs
        )
    return union_with_label("table_name", table_stats)
