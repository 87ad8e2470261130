"""The analytics view: the fact table joined to its four dimensions, with one row per ride.

Every job that changes the star schema refreshes its published views on commit. The refresh is
atomic, so readers always see a single consistent version.
"""

from __future__ import annotations

from functools import partial
from urllib.parse import quote
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kerbside.operators.columns import rename_columns
from kerbside.operators.joins import join_lookup, get_stored_hot_keys
from kerbside.planning import fits_broadcast
from kerbside.plans.star import (
    DIM_CITY,
    DIM_DATE,
    DIM_DRIVERS,
    DIM_PROMO,
    DIMENSION_KEYS,
    FACT,
    HOT_KEYS,
)
from kerbside.schemas import STAGED_DRIVERS
from kerbside.session import run_concurrently
from kerbside.sources import files
from kerbside.sources.store import Partitioning, TableStore

VIEW_NAME = "v_rides_analytics"

# View columns in order: ids, then driver, location, promo and date attributes, then measures.
VIEW_COLUMNS = """
    ride_id driver_id
    driver_name driver_age driver_city experience_years driver_avg_rating active_status
    ride_city state country region
    promo_code promo_type discount_percent discount_fixed_amount
    date day month month_name year quarter week_number weekday_name is_weekend
    distance_km duration_min fare ride_rating speed_kmh revenue_per_min long_ride discount_amount
""".split()

# Aliases for columns whose stored names would be ambiguous in the view.
FACT_ALIASES = {"city": "ride_city", "rating": "ride_rating"}
DRIVER_ALIASES = {
    "name": "driver_name",
    "age": "driver_age",
    "city": "driver_city",
    "average_rating": "driver_avg_rating",
}

# Store subfolder with one marker file per catalog view, so that any writer can discover the views.
_CATALOG_VIEWS = "_views"
# The store root for each temporary view. Kept in memory, as these views can't outlive the process.
_session_views: WeakKeyDictionary[SparkSession, dict[str, str]] = WeakKeyDictionary()


def build_rides_analytics(
    fact: DataFrame,
    drivers: DataFrame,
    cities: DataFrame,
    promos: DataFrame,
    dates: DataFrame,
    partitioning: Partitioning | None = None,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Join the fact table to its dimensions, assuming the star schema's constraints hold.

    The driver dimension is the first to exceed the broadcast threshold, at which point joining it
    shuffles the fact table. Every ride has exactly one driver, so a left join is equivalent to an
    inner join, and Spark can eliminate it from queries that use no driver columns.

    If the fact table has a partition column derived from its date, the date join includes it as a
    join key. This enables partition pruning for filters on any calendar attribute.

    Without `hot_keys`, each dimension too large to broadcast needs an extra scan to detect skew.
    """

    def get_hot_keys(key: str) -> DataFrame | None:
        return None if hot_keys is None else get_stored_hot_keys(hot_keys, key)

    date_keys = ["date"]
    if partitioning:
        dates = dates.withColumn(partitioning.column, expr(partitioning.expression))
        date_keys.append(partitioning.column)
    drivers = rename_columns(drivers.select(*STAGED_DRIVERS), DRIVER_ALIASES)
    dimensions = dates, cities, promos, drivers
    # Estimate dimension sizes concurrently up front, rather than sequentially at each join.
    run_concurrently(
        fact.sparkSession, *(partial(fits_broadcast, df) for df in dimensions)
    )
    joined_df = fact
    for dimension, join_keys in (
        (dates, date_keys),
        (cities, ["city"]),
        (promos, ["promo_code"]),
    ):
        dimension_hot_keys = get_hot_keys(join_keys[0])
        joined_df = join_lookup(
            joined_df,
            dimension,
            join_keys,
            "inner",
            spread_by="ride_id",
            hot=dimension_hot_keys,
        )
    joined_df = join_lookup(
        joined_df,
        drivers,
        ["driver_id"],
        spread_by="ride_id",
        hot=get_hot_keys("driver_id"),
        unique=True,
    )
    return rename_columns(joined_df, FACT_ALIASES).select(*VIEW_COLUMNS)


def publish_view(store: TableStore, name: str = VIEW_NAME) -> DataFrame:
    """Create or replace a temporary view of the stored star schema and return it as a DataFrame.

    Commits from this process refresh the view. The returned DataFrame is pinned to this version.
    """
    build_rides_analytics(
        store.read(FACT, with_partition=True),
        *map(store.read, (DIM_DRIVERS, DIM_CITY, DIM_PROMO, DIM_DATE)),
        store.partitioning(FACT),
        store.read(HOT_KEYS) if HOT_KEYS in store else None,
    ).createOrReplaceTempView(name)
    _session_views.setdefault(store.spark, {})[name] = files.qualify_path(
        store.spark, store.root
    )
    return store.spark.table(name)


def publish_catalog_view(
    store: TableStore, database: str, name: str = VIEW_NAME
) -> DataFrame:
    """Create or replace a persistent view of the star schema for BI tools and other sessions.

    Each version has its own external tables, so replacing the view switches all tables atomically.
    Commits from any process that shares the catalog refresh the view.
    """
    tables = {
        table: store.register(table, database) for table in (FACT, *DIMENSION_KEYS)
    }
    select_exprs = {column: f"{FACT}.{column}" for column in DIMENSION_KEYS.values()}
    for table, aliases in ((FACT, FACT_ALIASES), (DIM_DRIVERS, DRIVER_ALIASES)):
        select_exprs.update(
            {alias: f"{table}.{column} AS {alias}" for column, alias in aliases.items()}
        )
    # Join drivers last, as in `build_rides_analytics`, so filters on other dimensions apply first.
    join_keys = reversed(DIMENSION_KEYS.items())
    conditions = {table: f"{FACT}.{key} = {table}.{key}" for table, key in join_keys}
    if partitioning := store.partitioning(FACT):
        column, expression = partitioning
        tables[DIM_DATE] = (
            f"(SELECT *, {expression} AS {column} FROM {tables[DIM_DATE]})"
        )
        conditions[DIM_DATE] += f" AND {FACT}.{column} = {DIM_DATE}.{column}"
    if HOT_KEYS in store:
        hot_keys_join = f"""LEFT JOIN {store.register(HOT_KEYS, database)} hot
            ON key_column = 'driver_id' AND _key_hash = xxhash64(driver_id)"""
        salts = {
            FACT: "pmod(xxhash64(ride_id), coalesce(_pieces, 1))",
            DIM_DRIVERS: "explode(sequence(0, coalesce(_pieces, 1) - 1))",
        }
        for table, salt in salts.items():
            projection = f"/*+ BROADCAST(hot) */ own.*, {salt} AS _salt"
            tables[table] = (
                f"(SELECT {projection} FROM {tables[table]} own {hot_keys_join})"
            )
        conditions[DIM_DRIVERS] += f" AND {FACT}._salt = {DIM_DRIVERS}._salt"
    joins = (
        f"JOIN {tables[table]} {table} ON {on}" for table, on in conditions.items()
    )
    store.spark.sql(
        f"""CREATE OR REPLACE VIEW {database}.{name} COMMENT '{_build_view_comment(store)}' AS
            SELECT {", ".join(select_exprs.get(column, column) for column in VIEW_COLUMNS)}
            FROM {tables[FACT]} {FACT} {" ".join(joins)}"""
    )
    if f"{database}.{name}" not in _list_catalog_views(store):
        files.create_text(
            store.spark, f"{store.root}/{_CATALOG_VIEWS}/{database}.{name}", ""
        )
    return store.spark.table(f"{database}.{name}")


def refresh_views(store: TableStore) -> None:
    """Refresh published views to the store's version, skipping any since dropped or repointed."""
    root = files.qualify_path(store.spark, store.root)
    for session in filter(
        None, (session_ref() for session_ref in _session_views.keyrefs())
    ):
        if session.sparkContext is store.spark.sparkContext:
            for name, view_root in _session_views[session].copy().items():
                if view_root == root and session.catalog.tableExists(name):
                    publish_view(TableStore(session, store.root, store.version), name)
    catalog = store.spark.catalog
    for view in _list_catalog_views(store):
        if catalog.tableExists(view) and catalog.getTable(
            view
        ).description == _build_view_comment(store):
            publish_catalog_view(store, *view.rsplit(".", 1))


def _list_catalog_views(store: TableStore) -> list[str]:
    names = files.list_names(store.spark, f"{store.root}/{_CATALOG_VIEWS}")
    return [name for name in names if not name.endswith(".pending")]


def _build_view_comment(store: TableStore) -> str:
    return (
        f"The rides of {quote(files.qualify_path(store.spark, store.root), safe='/:')}"
    )
