"""Ingest sign-ups continuously, handling late and duplicate batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from tillmart.functions.conditions import is_null
from tillmart.loading.loader import OFFER_KEY, quarantine_of
from tillmart.loading.rules import accepted, is_rejected, not_stored, with_breaches
from tillmart.operators.dedup import first_per_key
from tillmart.operators.joins import prune_by_batch_keys
from tillmart.session import run_concurrently
from tillmart.sources.schemas import ID, INCOMING_USERS, USERS, columns
from tillmart.sources.store import TableStore
from tillmart.sources.tables import ShopTables
from tillmart.streaming.runner import start_foreach_batch_stream

NEW_USERS = "new_users"

_COUNTED_SIGNUPS_TABLE = "counted_signups"
# Sign-ups with a null email are not duplicates of each other, so their key also includes seq.
_DEDUP_KEY = ("email", "seq_if_no_email")


def start_new_users_stream(
    signups: DataFrame, target: str, shop: ShopTables, every: str | None = None
) -> StreamingQuery:
    """Maintain the earliest valid sign-up and an ``attempts`` count for each unregistered email.

    Earliest means the lowest ``seq``, so a late batch can replace the current row. Rows that
    violate a constraint of the users table are quarantined.
    """

    def create_tables(store: TableStore) -> None:
        extra_fields = columns(attempts=LongType(), seq_if_no_email=ID)
        store.create(_COUNTED_SIGNUPS_TABLE, INCOMING_USERS.schema)
        store.create(NEW_USERS, StructType([*INCOMING_USERS.schema, *extra_fields]))

    def apply_batch(store: TableStore, batch: DataFrame) -> None:
        checked_df = store.scratch(with_breaches(batch, USERS, shop))
        run_concurrently(
            store.spark,
            lambda: store.upsert(
                quarantine_of(USERS), checked_df.filter(is_rejected()), OFFER_KEY
            ),
            lambda: _upsert_earliest_signups(store, shop, accepted(checked_df)),
        )

    return start_foreach_batch_stream(
        signups, target, create_tables, apply_batch, every
    )


def _upsert_earliest_signups(
    store: TableStore, shop: ShopTables, valid_df: DataFrame
) -> None:
    unregistered_df = not_stored(
        valid_df, prune_by_batch_keys(shop.users, valid_df, ["email"]), USERS
    )
    counted_df = store.lookup(_COUNTED_SIGNUPS_TABLE, valid_df, OFFER_KEY)
    new_df = store.upsert(
        _COUNTED_SIGNUPS_TABLE,
        unregistered_df.join(counted_df, "seq", "left_anti"),
        OFFER_KEY,
    ).withColumns(
        {
            "attempts": F.lit(1),
            "seq_if_no_email": F.when(is_null("email"), F.col("seq")),
        }
    )
    existing_df = store.lookup(NEW_USERS, new_df, _DEDUP_KEY)
    earliest_df = first_per_key(
        new_df.unionByName(existing_df), ["email"], "seq", totals=["attempts"]
    )
    store.upsert(NEW_USERS, earliest_df, _DEDUP_KEY)
