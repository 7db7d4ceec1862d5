"""End-to-end batch and streaming pipelines from the request log to the event tables and the report.

Free-form headers are dropped: they can overwrite any event field, and a client must not set its own price.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from lootline.analytics.report import publish_player_report
from lootline.game.message_log import refresh_derived_table, publish_requests
from lootline.ingest.events import EVENT_TABLES, EventTable, build_table_rows
from lootline.session import map_concurrently
from lootline.sinks.idempotent import DATE
from lootline.sinks.warehouse import Warehouse
from lootline.streaming.landing import LandingPipeline, QueryCallback
from lootline.streaming.publishing import open_live_topic, publish_live
from lootline.streaming.runner import EVERY_TEN_SECONDS, AVAILABLE_NOW, Trigger, finish


def _clear_extra_headers(requests: DataFrame) -> DataFrame:
    return requests.withColumn(
        "extra_headers", lit(None).cast(requests.schema["extra_headers"].dataType)
    )


def _load_table_from_log(table: EventTable, warehouse: Warehouse) -> None:
    refresh_derived_table(
        warehouse,
        table.name,
        lambda messages: build_table_rows(messages, table, [DATE]),
    )


def run_batch_pipeline(
    requests: DataFrame,
    prices: DataFrame,
    starter_guilds: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Publish events for the requests, load them into the three event tables, and build the player report.

    Later runs are incremental: they reprocess only days changed by new requests, and match a full refresh.
    """
    publish_requests(_clear_extra_headers(requests), prices, starter_guilds, warehouse)
    map_concurrently(
        warehouse.spark,
        lambda table: _load_table_from_log(table, warehouse),
        EVENT_TABLES,
    )
    return publish_player_report(warehouse)


@dataclass(frozen=True)
class StreamingPipeline:
    """Pipeline that streams ``requests`` through the live message log into the three catalog tables."""

    requests: DataFrame
    prices: DataFrame
    starters: DataFrame
    warehouse: Warehouse

    def run(
        self, trigger: Trigger = EVERY_TEN_SECONDS, watch: QueryCallback | None = None
    ) -> None:
        """Publish and ingest concurrently until any query terminates, then stop them all and raise if one failed."""
        publisher = self._publish(trigger)
        try:
            self._landing().run(trigger, watch, beside={"publisher": publisher})
        finally:
            publisher.stop()

    def catch_up(self) -> None:
        """Publish and ingest all currently available requests, then stop."""
        finish(self._publish(AVAILABLE_NOW))
        self._landing().catch_up()

    def _publish(self, trigger: Trigger) -> StreamingQuery:
        return publish_live(
            _clear_extra_headers(self.requests),
            self.prices,
            self.starters,
            self.warehouse,
            trigger,
        )

    def _landing(self) -> LandingPipeline:
        landing = LandingPipeline(
            open_live_topic(self.warehouse), self.warehouse, starting="earliest"
        )
        landing.print_schemas()
        return landing
