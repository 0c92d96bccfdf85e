"""Send messages through a caller-supplied mail service client, with retries."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from operator import itemgetter

from pyspark.sql import DataFrame, Row

from playtally.schemas import MESSAGE_KEY
from playtally.sources.calls import register_pickle_by_value
from playtally.sources.journal import Journal

register_pickle_by_value(__name__)

SENT = "sent"
REFUSED = "refused"
DEFERRED = "deferred"

# 4xx errors that are not caused by the message itself: auth failures, timeouts and rate limiting.
_RETRYABLE_STATUSES = {401, 403, 408, 429}
_CHUNK_SIZE = 1000


@dataclass(frozen=True)
class Message:
    """An email. `key` is an idempotency key, stable across attempts, that lets the service drop duplicates."""

    key: str
    attempt: int
    from_email: str
    to_email: str
    subject: str
    html: str


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts per message in one run, and the initial backoff delay, which doubles after each attempt."""

    attempts: int = 3
    pause_seconds: float = 1.0


# Sends a message and returns the HTTP status and response body. Runs on the executors and may raise.
MailService = Callable[[Message], tuple[int, str | None]]


def send_messages(
    messages_df: DataFrame,
    service: MailService,
    retry_policy: RetryPolicy,
    journal: Journal,
) -> None:
    """Send outbox rows and write a receipt for each attempt. The `attempts` column counts previous attempts.

    Each receipt is written to the journal before the next call, so a retried Spark task resumes from the
    receipts of its previous attempts. Failures are retried per chunk so that they share one backoff delay.
    """

    def send_partition(rows: Iterator[Row]) -> None:
        with journal.in_task() as (previous_receipts, write_receipt):
            latest_receipts = {
                _idempotency_key(receipt): receipt
                for receipt in sorted(previous_receipts, key=itemgetter("attempt"))
            }

            def should_send(row: Row, retry: int) -> bool:
                receipt = latest_receipts.get(_idempotency_key(row))
                return (
                    not receipt
                    or receipt["outcome"] == DEFERRED
                    and receipt["attempt"] <= row["attempts"] + retry
                )

            while chunk := list(islice(rows, _CHUNK_SIZE)):
                for retry in range(retry_policy.attempts):
                    pending_rows = [row for row in chunk if should_send(row, retry)]
                    if retry and pending_rows:
                        time.sleep(retry_policy.pause_seconds * 2 ** (retry - 1))
                    for row in pending_rows:
                        latest_receipts[_idempotency_key(row)] = receipt = (
                            _attempt_send(service, row, row["attempts"] + retry + 1)
                        )
                        write_receipt(receipt)

    messages_df.foreachPartition(send_partition)


def _idempotency_key(row: Row | dict) -> str:
    return f"{row['user_id']}/{row['time_added']}{'/pooled' if row['pooled'] else ''}"


def _attempt_send(service: MailService, row: Row, attempt: int) -> dict:
    message = Message(
        _idempotency_key(row),
        attempt,
        row["from_email"],
        row["to_email"],
        row["subject"],
        row["html"],
    )
    try:
        status, response_text = service(message)
    except Exception as error:
        status, response_text = None, type(error).__name__
    key_fields = {name: row[name] for name in MESSAGE_KEY}
    return {
        **key_fields,
        "attempt": attempt,
        "status": status,
        "answer": response_text,
        "outcome": _classify_status(status),
    }


def _classify_status(status: int | None) -> str:
    if status is None or status in _RETRYABLE_STATUSES:
        return DEFERRED
    return {2: SENT, 4: REFUSED}.get(status // 100, DEFERRED)
