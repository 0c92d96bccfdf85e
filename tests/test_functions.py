"""Tests for column expressions. The malformed JSON strings and timestamps are synthetic."""

import json
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from playtally.functions import times
from playtally.functions.html import Layout, TemplateError, render_html
from playtally.functions.keys import address_key, spelling_key
from playtally.functions.reports import report_from_json, report_to_json
from playtally.functions.strict_json import is_strict_json
from playtally.schemas import columns
from tests.support import at, make_df, report


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_df(spark, columns(place="long", value=data_type), enumerate(values))
    return (
        df.orderBy("place")
        .select(column_fn(col("value")))
        .toArrow()
        .column(0)
        .to_pylist()
    )


def test_parse_played_at_handles_utc_offsets(spark):
    texts = [
        "2024-01-23T10:00:00Z",
        "2024-01-23T15:30:00.000+05:30",
        "2024-01-23T02:00:00.000001-08:00",
    ]
    expected = [
        at("2024-01-23 10:00"),
        at("2024-01-23 10:00"),
        at("2024-01-23 10:00:00.000001"),
    ]
    assert evaluate(spark, times.parse_played_at, texts) == expected


def test_parse_played_at_returns_null_for_invalid_timestamps(spark):
    texts = [
        *(
            None,
            "",
            "now",
            "2024-01-23",
            "2024-01-23T10:00:00",
            "2024-01-23 10:00:00Z",
            " 2024-01-23T10:00:00Z",
        ),
        *(
            "2024-01-23T10:00:00Z\n",
            "2023-02-29T10:00:00Z",
            "2024-01-23T24:00:00Z",
            "2024-01-23T23:59:60Z",
        ),
        *(
            "2024-01-23T10:00:00.1234567Z",
            "2024-01-23T10:00:00+0100",
            "0000-01-01T00:00:00Z",
        ),
        *(
            "2024-01-23T10:00:00+01:60",
            "2024-01-23T10:00:00+25:00",
            "٢٠٢٤-01-23T10:00:00Z",
        ),
    ]
    assert set(evaluate(spark, times.parse_played_at, texts)) == {None}


def test_day_and_week_end_boundaries_include_midnight(spark):
    timestamps = [
        at("2024-01-21"),
        at("2024-01-21 00:00:00.000001"),
        at("1969-12-27 23:59:59.999999"),
        None,
    ]
    for column_fn, expected in [
        (
            times.utc_date,
            [date(2024, 1, 21), date(2024, 1, 21), date(1969, 12, 27), None],
        ),
        (
            times.day_end,
            [date(2024, 1, 21), date(2024, 1, 22), date(1969, 12, 28), None],
        ),
        (
            times.week_end,
            [date(2024, 1, 21), date(2024, 1, 28), date(1969, 12, 28), None],
        ),
        (times.utc_hour, [0, 0, 23, None]),
    ]:
        assert evaluate(spark, column_fn, timestamps, "timestamp") == expected


def test_cursor_slots_step_back_from_run_time(spark):
    run_times = [at("2022-12-15 07:47:53.341")]
    (cursors,) = evaluate(
        spark, lambda value: times.cursor_slots(value, 12, 7200), run_times, "timestamp"
    )
    assert (len(cursors), cursors[0], cursors[-1]) == (12, 1671090473341, 1671090394141)


def test_sundays_between_requires_ordered_sunday_bounds():
    assert times.sundays_between(date(2024, 1, 21), date(2024, 1, 28)) == [
        date(2024, 1, 21),
        date(2024, 1, 28),
    ]
    for start, end in [
        (date(2024, 1, 22), date(2024, 1, 28)),
        (date(2024, 1, 28), date(2024, 1, 21)),
    ]:
        with pytest.raises(ValueError):
            times.sundays_between(start, end)


def test_strict_json_accepts_exactly_one_complete_value(spark):
    valid = ["[]", " null\n", "-0.5e3", '"x"', '{"a":1,"a":2}', '[{"a":[{}]}]', "1e999"]
    invalid = [
        "",
        " ",
        "[1",
        "[1] x",
        "[1]]",
        "1 2",
        "1,2",
        "[1,]",
        "{'a':1}",
        "NaN",
        "01",
        '"\t"',
        '1],"x":[2',
        "/**/1",
    ]
    assert evaluate(spark, is_strict_json, valid + invalid) == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_strict_json_rejects_envelope_injection_and_accepts_deep_or_long_values(spark):
    injections = [
        f'{report(A=1)}],"{sentinel}":[]}}}} junk'
        for sentinel in ("playtally: end of text", "0" * 64)
    ]
    injections += ["1]} junk", "1} junk", '1,"x":2', "]}", "}"]
    extreme = [
        "[" * 50_000 + "]" * 50_000,
        "1" * 50_000,
        '{"a":' * 2000 + "1" + "}" * 2000,
    ]
    assert evaluate(spark, is_strict_json, injections + extreme) == [False] * len(
        injections
    ) + [True] * len(extreme)
    assert set(evaluate(spark, report_from_json, injections + extreme)) == {None}


_JSON_VALUES = st.recursive(
    st.none() | st.integers() | st.text('a"\\]}é', max_size=3),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from(["text", "parts", "error"]), children),
    max_leaves=6,
)
_TRIM_LENGTHS = st.integers(0, 12)
_JSON_FRAGMENTS = st.builds(
    lambda value, start, stop: json.dumps(value)[start : -stop or None],
    _JSON_VALUES,
    _TRIM_LENGTHS,
    _TRIM_LENGTHS,
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(_JSON_FRAGMENTS, min_size=1, max_size=2).map("".join),
        min_size=20,
        max_size=40,
    )
)
def test_strict_json_matches_stdlib_parser(spark, texts):
    def is_valid_json(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    assert evaluate(spark, is_strict_json, texts) == [
        is_valid_json(text) for text in texts
    ]


def test_report_json_is_compact_with_explicit_nulls_and_minimal_escaping(spark):
    input_json = (
        '[ {"count": 2, "artist_name": "Zo\\u00e9 \\/ \\"\\n", "x": 1}, {"count": 0} ]'
    )
    expected = (
        '[{"artist_name":"Zoé / \\"\\n","count":2},{"artist_name":null,"count":0}]'
    )
    assert evaluate(
        spark, lambda text: report_to_json(report_from_json(text)), [input_json, "[]"]
    ) == [expected, "[]"]


def test_render_html_preserves_whitespace_around_loop(spark):
    layout = Layout.from_template(
        "<ol>\n  {% for item in wrapped %}\n    <li>{{item}}</li>\n  {% endfor %}\n</ol>"
    )
    rendered = evaluate(
        spark,
        lambda text: render_html(layout, report_from_json(text)),
        [report(Ana=3, Bo=2), "[]"],
    )
    assert rendered == [
        "<ol>\n  \n    <li>{'artist_name': 'Ana', 'count': 3}</li>\n  "
        "\n    <li>{'artist_name': 'Bo', 'count': 2}</li>\n  \n</ol>",
        "<ol>\n  \n</ol>",
    ]


def test_render_html_escapes_names_without_expanding_placeholders(spark):
    layout = Layout.from_template(
        "{{item}}{% for item in wrapped %}{{item}};{% endfor %}"
    )
    text = json.dumps(
        [{"artist_name": 'D\'Or & <"{{item}}"> $1 %s', "count": 1}, {"count": 0}]
    )
    assert evaluate(
        spark, lambda value: render_html(layout, report_from_json(value)), [text]
    ) == [
        "{{item}}{'artist_name': 'D&#39;Or &amp; &lt;&quot;{{item}}&quot;&gt; $1 %s', 'count': 1};"
        "{'artist_name': None, 'count': 0};"
    ]


@pytest.mark.parametrize(
    "template",
    [
        "no loop",
        "{% for item in wrapped %}{{item}}",
        "{% endfor %}{% for item in wrapped %}{{item}}",
        "{% for item in wrapped %}no item{% endfor %}",
        "{% for item in wrapped %}{{item}}{% endfor %}" * 2,
    ],
)
def test_template_requires_exactly_one_valid_loop(template):
    with pytest.raises(TemplateError):
        Layout.from_template(template)


def test_keys_normalize_case_whitespace_and_unicode(spark):
    names = ["Zoé B", "\tZOÉ \r\n b ", "Zoe B", " \n"]
    assert evaluate(spark, spelling_key, names) == ["zoé b", "zoé b", "zoe b", ""]
    assert evaluate(spark, address_key, [" A@Mail.example "]) == ["a@mail.example"]
