"""Delivery of the messages queued in the outbox."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from playtally.schemas import MESSAGE_KEY, RECEIPTS
from playtally.sources.calls import task_count
from playtally.sources.folders import Folder
from playtally.sources.journal import Journal
from playtally.sources.mail_service import (
    DEFERRED,
    MailService,
    RetryPolicy,
    send_messages,
)
from playtally.sources.table import Dates
from playtally.sources.warehouse import Warehouse

QUEUED = "queued"


def deliver_outbox(
    warehouse: Warehouse,
    service: MailService,
    dates: Dates | None = None,
    retries: RetryPolicy = RetryPolicy(),
    messages_per_task: int = 5000,
) -> None:
    """Send the queued and deferred messages for `dates` (all dates by default) and record each response.

    Tasks write each response to a journal as it arrives. The journal is merged into the receipts table at the
    end of this run or, after an interruption, at the start of the next, so a sent or refused message is never
    resubmitted. Only a request that was in flight when its task failed is repeated, with the same `Message.key`.
    """
    journals = Folder(warehouse.spark, warehouse.root) / "journals"
    _store_receipts(journals, warehouse)
    outbox = warehouse.outbox.read(dates)
    pending = _with_delivery_status(outbox, warehouse.receipts.read(dates)).filter(
        col("outcome").isin(QUEUED, DEFERRED)
    )
    # Partition by key so that a retried task gets the same messages.
    partitioned = pending.repartition(
        task_count(outbox, messages_per_task), *MESSAGE_KEY
    )
    send_messages(
        partitioned,
        service,
        retries,
        Journal((journals / "open" / uuid.uuid4().hex).uri()),
    )
    _store_receipts(journals, warehouse)


def _store_receipts(journals: Folder, warehouse: Warehouse) -> None:
    (journals / "stored").create()
    for run_id in (journals / "open").names():
        warehouse.receipts.append_distinct(
            Journal((journals / "open" / run_id).uri()).read(warehouse.spark, RECEIPTS)
        )
        (journals / "open" / run_id).rename(journals / "stored" / run_id)


def delivery_status(warehouse: Warehouse, dates: Dates | None = None) -> DataFrame:
    """Return each message's `attempts`, latest `status` and `outcome` ('queued', 'deferred', 'sent' or 'refused')."""
    messages = warehouse.outbox.read(dates).select(*MESSAGE_KEY, "to_email")
    return _with_delivery_status(messages, warehouse.receipts.read(dates))


def _with_delivery_status(messages: DataFrame, receipts: DataFrame) -> DataFrame:
    # Files written before pooled messages were introduced have no `pooled` column.
    messages, receipts = (df.fillna({"pooled": False}) for df in (messages, receipts))
    latest_receipts = receipts.groupBy(*MESSAGE_KEY).agg(
        F.max("attempt").alias("attempts"),
        max_by("status", "attempt").alias("status"),
        max_by("outcome", "attempt").alias("outcome"),
    )
    return messages.join(latest_receipts, list(MESSAGE_KEY), "left").fillna(
        {"attempts": 0, "outcome": QUEUED}
    )
