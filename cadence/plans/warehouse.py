"""The warehouse as a graph of lazily built DataFrames.

``Warehouse`` holds the raw feeds and exposes every model of every layer as a cached
property, built from the models it depends on. Nothing runs until an action is called
on a model, except that the small plan dimension is stored before it is joined; a model
used by several others is planned once. ``build_warehouse`` in
:mod:`cadence.plans.pipeline` decides what to write and publish.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from cadence.operators.joins import sized_broadcast
from cadence.operators.shape import spread
from cadence.plans import bronze as B
from cadence.plans import gold as G
from cadence.plans import marts as M
from cadence.plans import silver as S
from cadence.session import store
from cadence.sources.feeds import read_feed, read_landed_feed
from cadence.sources.lookup import load_country_lookup
from cadence.sources.schemas import FEED_NAMES

#: Largest country lookup (estimated bytes) that is broadcast to every task.
COUNTRY_LOOKUP_MAX_BYTES = 16 * 1024 * 1024


class model(cached_property):
    """A warehouse model: built once on first use, unless the warehouse was given
    an already materialised DataFrame for it in ``overrides``."""

    def __get__(self, instance, owner=None):
        if instance is not None and self.attrname in instance.overrides:
            return instance.overrides[self.attrname]
        return super().__get__(instance, owner)


@dataclass
class Warehouse:
    """All models of the warehouse, built on demand from the raw feeds.

    ``overrides`` may hold already materialised tables by model name (for example
    ``silver_invoices`` read back from the silver layer); models depending on them
    then build on those instead of re-deriving them from the raw feeds.
    """

    spark: SparkSession
    raw: dict[str, DataFrame]
    loaded_at: dt.datetime | Column | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, loaded_at: dt.datetime | Column | None = None) -> "Warehouse":
        """Read every feed from a table root (``<root>/<feed>.parquet``)."""
        return cls(spark, {name: read_feed(spark, root, name) for name in FEED_NAMES}, loaded_at)

    @classmethod
    def from_landing(cls, spark: SparkSession, lake: str, loaded_at: dt.datetime | Column | None = None) -> "Warehouse":
        """Read every feed as it arrives, as JSON lines in partition folders and a CSV lookup."""
        return cls(spark, {name: read_landed_feed(spark, lake, name) for name in FEED_NAMES}, loaded_at)

    @classmethod
    def from_published(
        cls,
        spark: SparkSession,
        root: str,
        tables: dict[str, str],
        loaded_at: dt.datetime | Column | None = None,
    ) -> "Warehouse":
        """A warehouse whose models named in ``tables`` (model -> table name) are read
        from already published tables, so measures scan materialised marts instead of
        re-deriving them from the feeds. Tables missing from the catalog are skipped."""
        wh = cls.from_root(spark, root, loaded_at)
        for model_name, table in tables.items():
            if spark.catalog.tableExists(table):
                wh.materialize(model_name, spark.table(table))
        return wh

    def materialize(self, name: str, df: DataFrame) -> DataFrame:
        """Use ``df`` (typically a table just written and read back) as model ``name``
        from now on, so later models build on it instead of recomputing it."""
        self.overrides[name] = df
        self.__dict__[name] = df
        return df

    # ---------------------------------------------------------------- lookup
    @model
    def countries(self) -> DataFrame:
        return sized_broadcast(load_country_lookup(self.raw["dim_country"]), COUNTRY_LOOKUP_MAX_BYTES)

    # ---------------------------------------------------------------- bronze
    @model
    def bronze_distributors(self) -> DataFrame:
        return B.bronze_distributors(self.raw["distributors"], self.loaded_at)

    @model
    def bronze_sell_out(self) -> DataFrame:
        return B.bronze_sell_out(self.raw["sell_out"], self.loaded_at)

    @model
    def bronze_invoices(self) -> DataFrame:
        return B.bronze_invoices(self.raw["subscription_invoices"], self.loaded_at)

    @model
    def bronze_subscription_events(self) -> DataFrame:
        return B.bronze_subscription_events(self.raw["subscription_events"], self.loaded_at)

    @model
    def bronze_subscription_terms(self) -> DataFrame:
        return B.bronze_subscription_terms(self.raw["subscription_terms"], self.loaded_at)

    @model
    def bronze_telemetry(self) -> DataFrame:
        return B.bronze_telemetry(self.raw["telemetry_machine"], self.loaded_at)

    # ---------------------------------------------------------------- silver
    @model
    def silver_distributors(self) -> DataFrame:
        return S.silver_distributors(self.bronze_distributors, self.countries, self.loaded_at)

    @model
    def silver_sell_out(self) -> DataFrame:
        return S.silver_sell_out(self.bronze_sell_out, self.countries, self.loaded_at)

    @model
    def silver_invoices(self) -> DataFrame:
        return S.silver_invoices(self.bronze_invoices, self.loaded_at)

    @model
    def silver_subscription_events(self) -> DataFrame:
        return S.silver_subscription_events(self.bronze_subscription_events, self.loaded_at)

    @model
    def silver_subscription_terms(self) -> DataFrame:
        return S.silver_subscription_terms(self.bronze_subscription_terms, self.loaded_at)

    @model
    def silver_telemetry(self) -> DataFrame:
        return S.silver_telemetry(spread(self.bronze_telemetry), self.loaded_at)

    # ---------------------------------------------------------------- gold
    @model
    def dim_subscription_terms(self) -> DataFrame:
        return G.dim_subscription_terms(self.silver_subscription_terms)

    @model
    def dim_distributor(self) -> DataFrame:
        return G.dim_distributor(self.silver_distributors)

    @model
    def fact_sell_out(self) -> DataFrame:
        return G.fact_sell_out(self.silver_sell_out)

    @model
    def credited_sell_out(self) -> DataFrame:
        return G.credited_sell_out(self.silver_sell_out)

    @model
    def dim_customer(self) -> DataFrame:
        return G.dim_customer(self.credited_sell_out, self.dim_distributor)

    @model
    def dim_customer_backfilled(self) -> DataFrame:
        return G.dim_customer(self.credited_sell_out, self.dim_distributor, backfill=True)

    @model
    def dim_product_type(self) -> DataFrame:
        return G.dim_product_type(self.credited_sell_out)

    @model
    def dim_vin(self) -> DataFrame:
        return G.dim_vin(self.silver_sell_out)

    @model
    def fact_invoice(self) -> DataFrame:
        return G.fact_invoice(self.silver_invoices, self.dim_subscription_terms)

    @model
    def fact_subscription_events(self) -> DataFrame:
        return G.fact_subscription_events(self.silver_subscription_events, self.dim_subscription_terms)

    @model
    def dim_subscription_plan(self) -> DataFrame:
        # Which amounts a plan had does not depend on the contracts of its invoices.
        return G.dim_subscription_plan(self.silver_invoices)

    @model
    def plan_versions(self) -> DataFrame:
        """The plan dimension for joins. Its few rows are worked out and stored first, so that its
        size is known and no fact is shuffled to meet it."""
        plans = self.dim_subscription_plan
        if "dim_subscription_plan" not in self.overrides:
            plans = store(plans, "plan-versions")
        return sized_broadcast(plans)

    @model
    def fact_telemetry(self) -> DataFrame:
        return G.fact_telemetry(self.silver_telemetry)

    # ---------------------------------------------------------------- marts
    @model
    def mart_sell_out(self) -> DataFrame:
        return M.mart_sell_out(self.credited_sell_out, self.dim_customer, self.dim_distributor, self.dim_product_type)

    @model
    def mart_vin_bridge(self) -> DataFrame:
        return M.mart_vin_bridge(self.dim_vin, self.mart_sell_out)

    @model
    def vin_attribution(self) -> DataFrame:
        return M.vin_attribution(self.mart_vin_bridge, self.dim_customer, self.dim_distributor)

    @model
    def latest_owner_attribution(self) -> DataFrame:
        return M.latest_owner_attribution(self.mart_sell_out, self.dim_customer, self.dim_distributor)

    @model
    def mart_invoices(self) -> DataFrame:
        return M.mart_invoices(self.fact_invoice, self.vin_attribution, self.plan_versions)

    @model
    def mart_invoices_latest_owner(self) -> DataFrame:
        return M.mart_invoices(self.fact_invoice, self.latest_owner_attribution, self.plan_versions)

    @model
    def mart_invoices_strict_plan(self) -> DataFrame:
        return M.mart_invoices(self.fact_invoice, self.vin_attribution, self.plan_versions, strict_plan=True)

    @model
    def mart_subscription_events(self) -> DataFrame:
        return M.mart_subscription_events(self.fact_subscription_events, self.vin_attribution)

    @model
    def mart_subscription_terms(self) -> DataFrame:
        return M.mart_subscription_terms(
            self.dim_subscription_terms, self.vin_attribution, self.mart_invoices, self.plan_versions
        )

    @model
    def mart_telemetry(self) -> DataFrame:
        return M.mart_telemetry(self.fact_telemetry, self.vin_attribution)

    @model
    def mart_total_revenue(self) -> DataFrame:
        return M.mart_total_revenue(self.mart_sell_out, self.mart_invoices)

    def daily_mrr(self, as_of: dt.date | Column | None = None) -> DataFrame:
        return M.mart_daily_mrr(self.mart_invoices, as_of)
