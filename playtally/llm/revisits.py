"""Resolve WARC revisit records, written on HTTP 304 Not Modified, to the content of their original responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    concat,
    get,
    last,
    lit,
    lower,
    spark_partition_id,
    split,
    struct,
    when,
)

from playtally.llm.tasks import stored
from playtally.llm.urls import canonical_url
from playtally.llm.warc import parse_record_headers, parse_record_payloads
from playtally.operators.skew import salt_for_join

# Headers that a 304 may not update: those describing the stored payload, and hop-by-hop headers (RFC 9111, 3.2).
PROTECTED_HEADERS = (
    "content-encoding content-length content-md5 content-range content-type"
    " connection keep-alive proxy-authenticate proxy-authentication-info proxy-authorization proxy-connection"
    " te trailer transfer-encoding upgrade"
).split()

# On equal timestamps revisits sort before responses, so a revisit only matches strictly earlier responses.
_TIMELINE_SORT_KEY = ["canonical_url", "date", "is_response", "record_id", "digest"]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for each revisit with the profile server-not-modified among the WARC `records` (record).

    Its original (`original_id`, `original_date`) is the latest complete response with status 200 that has
    its `canonical_url` and a strictly earlier date; of several at one instant, the one with the largest
    id. `outcome` is one of:

    - `resolved`: the `validator` that both carry agrees. That is the ETag, else Last-Modified, else the
      revisit's WARC-Refers-To, or `none` if neither has any. `payload` is then the original's, and
      `headers` are the original's as updated by the 304's, but for the `PROTECTED_HEADERS`.
    - `validator_mismatch`, or `unverifiable` if they have no validator in common.
    - `no_earlier_response`, or `malformed` if the revisit has no readable address or date.

    Identical records count once. Null and unreadable records, other types and other columns are ignored.
    Only headers are sorted; payloads are shuffled once, and those that many revisits share are salted.
    """
    is_response = (
        (col("warc_type") == "response") & (col("status") == 200) & col("complete")
    )
    is_revisit = (col("warc_type") == "revisit") & col("profile").endswith(
        "/revisit/server-not-modified"
    )
    headers_df = parse_record_headers(records).filter(is_response | is_revisit)
    headers_df = headers_df.withColumns(
        {"canonical_url": canonical_url(col("url")), "is_response": is_response}
    )
    headers_df = stored(
        headers_df.select(*_TIMELINE_SORT_KEY, "url", "refers_to", "headers").distinct()
    )

    is_well_formed = col("canonical_url").isNotNull() & col("date").isNotNull()
    malformed = headers_df.filter(~is_well_formed & ~col("is_response"))
    revisits = _with_latest_response(headers_df.filter(is_well_formed)).unionByName(
        malformed, allowMissingColumns=True
    )
    validation = _check_validators(col("headers"), col("original.headers"))
    outcome = (
        when(~is_well_formed, "malformed")
        .when(col("original").isNull(), "no_earlier_response")
        .when(col("check").isNull(), "unverifiable")
        .when(col("check.agrees"), "resolved")
        .otherwise("validator_mismatch")
    )
    is_resolved = col("outcome") == "resolved"
    validated = revisits.withColumn(
        "check", when(col("original").isNotNull(), validation)
    ).withColumn("outcome", outcome)
    outcomes = stored(
        validated.select(
            "record_id",
            "url",
            "canonical_url",
            "date",
            "outcome",
            "check.validator",
            col("original.record_id").alias("original_id"),
            col("original.date").alias("original_date"),
            when(
                is_resolved, merge_headers(col("original.headers"), col("headers"))
            ).alias("headers"),
            col("digest").alias("own_digest"),
            col("original.digest"),
        )
    )
    salted_revisits, salted_payloads = salt_for_join(
        outcomes.filter(is_resolved),
        parse_record_payloads(records),
        ["digest"],
        "own_digest",
    )
    unique_payloads = salted_payloads.repartition("digest", "salt").dropDuplicates(
        ["digest", "salt"]
    )
    result = salted_revisits.join(unique_payloads, ["digest", "salt"]).unionByName(
        outcomes.filter(~is_resolved), allowMissingColumns=True
    )
    return result.drop("digest", "salt", "own_digest")


def _with_latest_response(headers_df: DataFrame) -> DataFrame:
    """Attach the latest preceding response to each revisit as `original`, using a skew-resistant as-of join.

    Records are range-partitioned evenly, so one URL may span several partitions. A revisit matches the last
    preceding response for its URL in its own partition, falling back to the last one in any earlier partition.
    """
    partitioned = stored(
        headers_df.repartitionByRange(*_TIMELINE_SORT_KEY).withColumn(
            "range", spark_partition_id()
        )
    )
    response = when(col("is_response"), struct(*_TIMELINE_SORT_KEY, "headers"))
    # One row per partition, so the unpartitioned window below is cheap.
    last_responses = partitioned.groupBy("range").agg(F.max(response).alias("last"))
    preceding_partitions = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = last_responses.select(
        "range", F.max("last").over(preceding_partitions).alias("carried")
    )

    url_window = Window.partitionBy("range", "canonical_url").orderBy(
        *_TIMELINE_SORT_KEY[1:]
    )
    running_window = url_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_match = last(response, ignorenulls=True).over(running_window)
    revisits = (
        partitioned.withColumn("original", local_match)
        .filter(~col("is_response"))
        .join(broadcast(carryover), "range")
    )
    fallback_match = when(
        col("carried.canonical_url") == col("canonical_url"), col("carried")
    )
    return revisits.withColumn("original", coalesce("original", fallback_match)).drop(
        "range", "carried"
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the value of the first header called `name`, which must be lowercase."""
    return get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]


def _check_validators(new_headers: Column, old_headers: Column) -> Column:
    """Compare a 304 with a stored response; return the `validator` used and whether it `agrees` (RFC 9111, 4.3.4)."""
    new_etag = get_header(new_headers, "etag")
    old_etag = get_header(old_headers, "etag")
    new_modified = get_header(new_headers, "last-modified")
    old_modified = get_header(old_headers, "last-modified")
    # A weak ETag in the 304 matches the corresponding stored strong ETag, but not vice versa.
    comparisons = {
        "etag": (new_etag == old_etag) | (new_etag == concat(lit("W/"), old_etag)),
        "last_modified": new_modified == old_modified,
        "refers_to": col("refers_to") == col("original.record_id"),
        "none": when(
            coalesce(new_etag, old_etag, new_modified, old_modified).isNull(), True
        ),
    }
    return coalesce(
        *(
            when(
                is_match.isNotNull(),
                struct(lit(name).alias("validator"), is_match.alias("agrees")),
            )
            for name, is_match in comparisons.items()
        )
    )


def merge_headers(stored_headers: Column, updates: Column) -> Column:
    """Upsert `updates` into `stored_headers` by name, skipping protected and hop-by-hop headers."""
    hop_by_hop = split(
        lower(coalesce(get_header(updates, "connection"), lit(""))), r"\s*,\s*"
    )

    def is_updatable(header: Column) -> Column:
        return ~header["name"].isin(PROTECTED_HEADERS) & ~array_contains(
            hop_by_hop, header["name"]
        )

    def is_retained(header: Column) -> Column:
        return ~(array_contains(updates["name"], header["name"]) & is_updatable(header))

    return concat(
        F.filter(stored_headers, is_retained), F.filter(updates, is_updatable)
    )
