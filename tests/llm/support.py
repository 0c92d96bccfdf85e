"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import defaultdict

from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "12 34",
    "x",
    "é" * 5000,
    "\x00 a\x1fb c",
    "😀 漢字 İstanbul ΟΔΟΣ",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "id ids key doc row score count salt salts size token label draw held_back rejected lang_pred source_0 kept_0"
    " fingerprint leader component_id start end names found kind surrogates piece chosen digest range a.b"
).split()


def table(spark, schema, rows, partitions=3):
    return make_df(spark, StructType.fromDDL(schema), rows).repartition(partitions)


def documents(spark, texts):
    """Create a DataFrame of `texts` with sequential document IDs starting at 0."""
    return table(spark, "doc_id long, text string", list(enumerate(texts)))


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def with_metadata(df):
    """Add columns of types that Spark cannot sort or hash, plus others that must survive Arrow serialisation."""
    return df.withColumns(
        {
            "tags": expr("map('site', 'a', 'licence', null)"),
            "crawl": expr("array(named_struct('headers', map('etag', 1)))"),
            "raw": expr("parse_json('[1, null]')"),
            "fetched": expr("timestamp '2024-01-28 01:02:03Z'"),
            "price": expr("1.50BD"),
        }
    )


def random_words(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def index_by_key(df, key="doc_id"):
    """Collect `df` into a dict of rows indexed by `key`, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def reference_connected_components(nodes, edges):
    neighbours, labels = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = root
                stack += neighbours[node]
    return labels


def assert_no_python_or_cross_join(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
    )
