"""Incrementally maintained tables holding the latest version of every record in a lake.

Silver grows by a full snapshot on every pull. The tables under ``newest/`` do not, so the cost of publishing
deduplicated revenue scales with the number of current records, not the number of pulls. Their contents do not
depend on input batching, ordering or replays. ``CurrentView`` reads them so that reports can run against a lake.
"""

from __future__ import annotations

from functools import partial

from strata.layers.bronze import EMPTY_ORDERS
from strata.layers.silver import DATE_PARTS
from strata.operators.versions import VERSION, latest, latest_parts
from strata.schemas import LATEST_TABLES
from strata.sources.lake import Lake
from strata.streaming.loads import Load, ReducingStreamingLoad

_DEDUPLICATORS = {
    "orders": partial(latest_parts, key="order_id", part="line_no"),
    "customers": lambda df: latest(df, "customer_id"),
    "products": lambda df: latest(df, "product_id"),
}


def load(lake: Lake, entity: str) -> Load:
    """Build the streaming load that upserts an entity's latest record versions from silver.

    An order whose latest version has no valid lines is kept as a single row with a null ``line_no``.
    """
    source = lake.table(f"silver/{entity}")
    target_name = LATEST_TABLES[entity]
    df = source.read_stream().drop("source_file", "ingested_at")
    if entity == "orders":
        empty_orders = lake.table(EMPTY_ORDERS)
        empty_orders.create_if_missing(df.select("order_id", *VERSION).schema)
        df = df.drop(*DATE_PARTS).unionByName(
            empty_orders.read_stream(), allowMissingColumns=True
        )
    return ReducingStreamingLoad(
        df,
        lake.table(target_name),
        lake.checkpoint(target_name, source.generation()),
        reduce=_DEDUPLICATORS[entity],
    )
