"""Definitions of the two daily reports and detection of the days affected by new rows.

Both aggregate over joined row pairs: an order with two completed deliveries counts twice in every
measure of the channel report, and a payment counts once per finished order with the same join key.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dailylake.functions.sql import literal
from dailylake.operators.pairing import Side, aggregate_pair_observations
from dailylake.operators.pruning import prune_by_key_ranges
from dailylake.operators.skew import broadcast_if_small, lookup_join, profile_join
from dailylake.operators.statistics import STATISTICS, histogram, summarize
from dailylake.plans.channels import current_types, type_changes_since
from dailylake.plans.facts import (
    CREATED_DAY_RENAMES,
    DELIVERED,
    DELIVERY_MEASURES,
    DISTANCE_COLUMN,
    ORDER_DAY_COLUMNS,
    ORDER_MEASURES,
    PAID,
    PAYMENT_MEASURES,
    finished,
    with_channel_type,
)
from dailylake.plans.moment_formats import with_inferred_timestamps
from dailylake.runtime import materialize
from dailylake.schemas import to_struct_type
from dailylake.sources.landing import Tables
from dailylake.sources.published import DAY_COLUMNS

PAIR_COUNT = {"pair_count": "true"}


@dataclass(frozen=True)
class DailyReport:
    """A report of seven statistics per measure, grouped by order day and a category column.

    `observe` builds observations of the joined pairs from the input tables; `link` is the join key
    between orders and the `partner` table. If `guesses_dates` is set, the report also infers creation
    timestamps in unlisted formats and counts the pairs that needed inference as `guessed_pairs`.
    """

    name: str
    inputs: tuple[str, ...]
    partner: str
    link: str
    category: str
    measures: tuple[str, ...]
    observe: Callable[..., DataFrame]
    guesses_dates: bool = False

    @property
    def keys(self) -> tuple[str, ...]:
        return (*ORDER_DAY_COLUMNS, self.category)

    @property
    def figures(self) -> list[str]:
        return [
            f"{measure}_{statistic}"
            for measure in self.measures
            for statistic in STATISTICS
        ]

    @property
    def schema(self) -> StructType:
        key_fields = {
            **dict.fromkeys(DAY_COLUMNS, "int"),
            "date": "date",
            self.category: "string",
        }
        inference_fields = {"guessed_pairs": "bigint"} if self.guesses_dates else {}
        return to_struct_type(
            {**key_fields, **dict.fromkeys(self.figures, "double"), **inference_fields}
        )

    def build(self, tables: Tables) -> DataFrame:
        """Build the report from `tables`, excluding pairs with a null in any grouping key."""
        return self.summarize(self.observations(tables))

    def observations(self, tables: Tables) -> DataFrame:
        if not self.guesses_dates:
            return self.observe(tables)
        orders = with_inferred_timestamps(tables["orders"])
        return self.observe(
            {**tables, "orders": orders}, groups=[*ORDER_DAY_COLUMNS, "guessed"]
        )

    def summarize(self, observations: DataFrame, **options) -> DataFrame:
        if not self.guesses_dates:
            return summarize(observations, self.keys, self.measures, **options)
        value_counts = materialize(histogram(observations, [*self.keys, "guessed"]))
        inferred_pairs = value_counts.where("guessed AND measure = 0").groupBy(
            *self.keys
        )
        inferred_pairs = inferred_pairs.agg(F.expr("sum(weight) AS guessed_pairs"))
        summary = summarize(value_counts, self.keys, self.measures, **options)
        return summary.join(inferred_pairs, list(self.keys), "left").fillna(
            {"guessed_pairs": 0}
        )

    def days_touched_by(self, removed: Tables, tables: Tables) -> DataFrame:
        """Return each `(year, month, day)` whose metrics over `tables` may differ with and without the `removed` rows."""
        orders = tables["orders"]
        removed_keys = removed[self.partner].select(self.link).distinct()
        affected = [
            removed["orders"],
            lookup_join(orders, removed_keys, [self.link], "semi"),
        ]
        if "channels" in self.inputs:
            before, after = map(
                current_types,
                (tables["channels"].union(removed["channels"]), tables["channels"]),
            )
            affected.append(
                lookup_join(
                    orders,
                    before.subtract(after).select("channel_id"),
                    ["channel_id"],
                    "semi",
                )
            )
        return (
            reduce(
                DataFrame.union, (df.select(*CREATED_DAY_RENAMES) for df in affected)
            )
            .toDF(*DAY_COLUMNS)
            .dropna()
            .distinct()
        )

    def affected_days(self, tables: Tables, watermark: date) -> DataFrame:
        """Return each `(year, month, day)` that batches ingested on or after `watermark` may have changed.

        These are the days of new orders, of orders with a new `partner` row and, if the report
        uses channels, of orders whose channel type changed. Days of a channel that reverted
        to its original type are returned with `changed` set to false: their metrics are the same,
        but an intermediate run may have published them under the temporary type.
        """
        is_new = f"ingest_date >= {literal(watermark)}"
        orders = tables["orders"].withColumnsRenamed(CREATED_DAY_RENAMES)
        existing_orders = orders.where(f"NOT {is_new}")
        new_keys = tables[self.partner].where(is_new).select(self.link)
        matched_orders = lookup_join(
            prune_by_key_ranges(existing_orders, new_keys, self.link),
            new_keys.distinct(),
            [self.link],
            "semi",
        )
        affected = (
            orders.where(is_new)
            .union(matched_orders)
            .selectExpr(*DAY_COLUMNS, "true AS changed")
        )
        if "channels" in self.inputs:
            type_changes = type_changes_since(tables["channels"], watermark)
            # Skip the join if possible: a channel's orders span the full history, and most runs have no type changes.
            if change_count := type_changes.count():
                reclassified_orders = lookup_join(
                    existing_orders,
                    broadcast_if_small(type_changes, change_count),
                    ["channel_id"],
                )
                affected = affected.union(
                    reclassified_orders.select(*DAY_COLUMNS, "changed")
                )
        return (
            affected.dropna()
            .groupBy(*DAY_COLUMNS)
            .agg(F.expr("bool_or(changed) AS changed"))
        )


def build_delivery_observations(
    orders: DataFrame,
    deliveries: DataFrame,
    groups: Sequence[str],
    *,
    enrich: Callable[[DataFrame], DataFrame] = lambda orders: orders,
    weight: str = "1",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Build observations of the four delivery measures for finished orders joined to completed deliveries.

    `enrich` adds channel columns to the finished orders, which supply all `groups` columns.
    `also_on` lists additional join keys.
    """
    key = "delivery_order_id"
    orders = finished(orders)
    completed_deliveries = deliveries.where(DELIVERED)
    return aggregate_pair_observations(
        Side(enrich(orders), groups, ORDER_MEASURES, weight),
        Side(completed_deliveries, measures=[DISTANCE_COLUMN]),
        key,
        also_on,
        profile_join(orders, completed_deliveries, key),
    )


def observe_by_channel_type(
    tables: Tables, groups: Sequence[str] = ORDER_DAY_COLUMNS
) -> DataFrame:
    """Build delivery observations grouped by the order's `groups` and its current channel type."""
    return build_delivery_observations(
        tables["orders"],
        tables["deliveries"],
        [*groups, "channel_type"],
        enrich=partial(with_channel_type, channels=tables["channels"]),
    )


def observe_by_listing(
    tables: Tables,
    also_on: Sequence[str] = (),
    groups: Sequence[str] = ORDER_DAY_COLUMNS,
) -> DataFrame:
    """Build delivery observations, weighting each pair by the number of matching channel rows."""
    channel_counts = (
        tables["channels"]
        .groupBy("channel_id", "channel_type", *also_on)
        .agg(F.expr("count(*) AS listings"))
    )
    return build_delivery_observations(
        tables["orders"],
        tables["deliveries"],
        [*groups, "channel_type"],
        enrich=lambda orders: lookup_join(
            orders, channel_counts, ["channel_id", *also_on]
        ),
        weight="listings",
        also_on=also_on,
    )


def observe_by_method(
    tables: Tables,
    groups: Sequence[str] = ORDER_DAY_COLUMNS,
    measures: Sequence[str] = PAYMENT_MEASURES,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Build observations of finished orders joined to paid payments, by the order's `groups` and payment method."""
    return aggregate_pair_observations(
        Side(finished(tables["orders"]), groups),
        Side(tables["payments"].where(PAID), ["payment_method"], measures),
        "payment_order_id",
        also_on,
    )


def _with_null_safe_key(df: DataFrame, key: str) -> DataFrame:
    """Replace a null `key` with 0 for null-safe joins, adding a `no_<key>` flag to distinguish it from a real 0."""
    return df.withColumns(
        {f"no_{key}": F.expr(f"{key} IS NULL"), key: F.expr(f"coalesce({key}, 0)")}
    )


def _build_null_safe_payment_observations(tables: Tables) -> DataFrame:
    null_safe_tables = {
        name: _with_null_safe_key(df, "payment_order_id") for name, df in tables.items()
    }
    return observe_by_method(null_safe_tables, also_on=["no_payment_order_id"])


def _build_null_safe_delivery_observations(tables: Tables) -> DataFrame:
    join_key = "delivery_order_id"
    channel_keys = ["channel_id", "no_channel_id"]
    channel_types = (
        _with_null_safe_key(tables["channels"], "channel_id")
        .groupBy(*channel_keys)
        .agg(
            F.expr(
                "max(struct(ingest_date, channel_type)).channel_type AS channel_type"
            )
        )
    )
    return build_delivery_observations(
        _with_null_safe_key(tables["orders"], join_key),
        _with_null_safe_key(tables["deliveries"], join_key),
        [*ORDER_DAY_COLUMNS, "channel_type"],
        enrich=lambda orders: lookup_join(
            _with_null_safe_key(orders, "channel_id"), channel_types, channel_keys
        ),
        also_on=[f"no_{join_key}"],
    )


CHANNEL_REPORT = DailyReport(
    name="channel_report",
    inputs=("channels", "deliveries", "orders"),
    partner="deliveries",
    link="delivery_order_id",
    category="channel_type",
    measures=DELIVERY_MEASURES,
    observe=observe_by_channel_type,
)

PAYMENT_REPORT = DailyReport(
    name="payment_report",
    inputs=("orders", "payments"),
    partner="payments",
    link="payment_order_id",
    category="payment_method",
    measures=PAYMENT_MEASURES,
    observe=observe_by_method,
)

REPORTS = {report.name: report for report in (CHANNEL_REPORT, PAYMENT_REPORT)}

# Variants that reproduce metrics published under legacy join semantics. The first does not
# deduplicate channels, so a channel with two rows counts twice. The others use null-safe joins,
# so every order with a null join key matches every null-keyed row of the joined table.
CHANNEL_REPORT_PER_LISTING = replace(CHANNEL_REPORT, observe=observe_by_listing)
CHANNEL_REPORT_WITH_NULL_IDS = replace(
    CHANNEL_REPORT, observe=_build_null_safe_delivery_observations
)
PAYMENT_REPORT_WITH_NULL_IDS = replace(
    PAYMENT_REPORT, observe=_build_null_safe_payment_observations
)

# Report definitions used by runs that read only a window of ingest dates.
WINDOWED_REPORTS = {
    report.name: report for report in (CHANNEL_REPORT_PER_LISTING, PAYMENT_REPORT)
}
