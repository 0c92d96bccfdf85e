"""Paginated fetch of each user's recent plays. The caller supplies the client that makes a single request."""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, unix_millis, xxhash64

from playtally.functions.items import HTTP_OK
from playtally.schemas import PAGES, columns
from playtally.sources.calls import map_in_chunks, register_pickle_by_value

register_pickle_by_value(__name__)

_RESPONSE_SCHEMA = columns(
    user_id="long", slot="integer", before_ms="long", status="integer", body="string"
)


@dataclass(frozen=True)
class Paging:
    """Pagination settings: `slots` requests per user and run, moving the cursor back `step_ms` per non-empty page."""

    slots: int = 12
    step_ms: int = 7_200_000
    page_size: int = 50


@dataclass(frozen=True)
class PageRequest:
    """A request for the latest `limit` plays before `before_ms`; `account` is the full user row."""

    account: dict
    slot: int
    before_ms: int
    limit: int


# Returns the HTTP status and body for a request. Runs on the executors and may raise.
MusicService = Callable[[PageRequest], tuple[int, str | None]]


def request_pages(
    users: DataFrame,
    fetched_pages_col: str,
    service: MusicService,
    run_at: datetime,
    paging: Paging,
) -> DataFrame:
    """Fetch one run's pages for each row of `users`, including failed requests.

    `fetched_pages_col` names the column listing the (slot, before_ms, usable) of pages fetched by a previous
    attempt. Those pages are skipped and the cursor resumes from them. Every action on the result
    calls the service again, so write it out only once.
    """

    def fetch_chunk(accounts: list[dict]) -> Iterator[dict]:
        for account in accounts:
            fetched_pages = {
                page["slot"]: page for page in account.pop(fetched_pages_col) or ()
            }
            yield from _paginate(
                service, account, account.pop("start_ms"), fetched_pages, paging
            )

    run_at_col = lit(run_at)
    responses = map_in_chunks(
        users.withColumn("start_ms", unix_millis(run_at_col)),
        fetch_chunk,
        _RESPONSE_SCHEMA,
        chunk=50,
    )
    pages = responses.withColumns(
        {"run_at": run_at_col, "request_id": xxhash64("user_id", run_at_col, "slot")}
    )
    return pages.select(*PAGES.fieldNames())


def _paginate(
    service: MusicService,
    account: dict,
    cursor: int,
    fetched_pages: dict,
    paging: Paging,
) -> Iterator[dict]:
    # Cache the last result: moving the cursor across an interval with no plays returns the same page again.
    has_items = lru_cache(maxsize=1)(_has_items)
    for slot in range(paging.slots):
        if slot in fetched_pages:
            cursor = fetched_pages[slot]["before_ms"]
            is_usable = fetched_pages[slot]["usable"]
        else:
            try:
                status, body = service(
                    PageRequest(account, slot, cursor, paging.page_size)
                )
            except Exception as error:
                # Record only the exception type, since the message may contain the user's token.
                status, body = None, json.dumps({"error": type(error).__name__})
            is_usable = status == HTTP_OK and has_items(body)
            yield {
                "user_id": account["id"],
                "slot": slot,
                "before_ms": cursor,
                "status": status,
                "body": body,
            }
        if is_usable:
            cursor -= paging.step_ms


def _has_items(body: str | None) -> bool:
    try:
        items = json.loads(body, parse_constant=_reject_json_constant)["items"]
    except (KeyError, RecursionError, TypeError, ValueError):
        return False
    return isinstance(items, list) and len(items) > 0


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
