"""URL canonicalization, so that equivalent URLs compare equal."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_sort,
    concat,
    greatest,
    left,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    split,
    substr,
    transform,
    trim,
    unhex,
    upper,
    when,
)

# Query parameters used only for referral tracking.
TRACKING_PARAMETERS = "utm_[a-z]+|fbclid|gclid"

_URL_PATTERN = (
    r"(?s)^\s*([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#\s]+)([^?#]*)\??([^#]*)"
)


def canonical_url(url: Column) -> Column:
    """Normalize `url` per RFC 3986, section 6. Return null if the scheme or host is missing.

    Lowercases the scheme and host, decodes unnecessary percent-encoding and resolves dot segments. Drops the
    userinfo, default port, fragment and tracking parameters, and sorts the remaining parameters.
    Preserves anything that may identify a different resource: http vs. https, `www.`, path case and trailing slash.
    """
    scheme, host, path, query = (
        regexp_extract(trim(url), _URL_PATTERN, group) for group in range(1, 5)
    )
    origin = lower(concat(scheme, lit("://"), host))
    origin = regexp_replace(
        origin, r"^(http://.*):80$|^(https://.*):443$|:$|\.(?=:[0-9]*$|$)", "$1$2"
    )
    parameters = F.filter(
        split(_normalize_percent_encoding(query), "&"),
        lambda param: ~param.rlike(f"(?i)^(?:$|(?:{TRACKING_PARAMETERS})(?:=|$))"),
    )
    sorted_query = regexp_replace(
        array_join(array_sort(parameters), "&"), "(?s)^(?=.)", "?"
    )
    return when(
        host != "",
        concat(
            rtrim(origin, lit(".")),
            _remove_dot_segments(_normalize_percent_encoding(path)),
            sorted_query,
        ),
    )


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(chunk: Column) -> Column:
        escape = upper(left(chunk, lit(3)))
        rest = substr(chunk, lit(4))
        decoded = concat(unhex(substr(escape, lit(2))).cast("string"), rest)
        is_unreserved = escape.rlike("^%(?:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)")
        return (
            when(is_unreserved, decoded)
            .when(escape.rlike("^%[0-9A-F]{2}"), concat(escape, rest))
            .otherwise(chunk)
        )

    return array_join(transform(split(text, "(?=%)"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the `.` and `..` segments in `path`. An empty path becomes `/`."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(substr(regexp_replace(path, r"/\.\.?$", "$0/"), lit(2)), "/")
    return concat(
        lit("/"),
        array_join(
            aggregate(segments, array().cast("array<string>"), apply_segment), "/"
        ),
    )
