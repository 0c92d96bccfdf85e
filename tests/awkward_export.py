"""Generate a small export of edge cases: ties, nulls, boundary timestamps and malformed JSON.

All data here, including the tokens and corrupted strings, is synthetic.
"""

import json
from datetime import date, timedelta, timezone
from random import Random

from tests.support import TEMPLATE, at, item, write_export

USER_IDS = [1, 2, 3, 4, 5, 6, 7, 2**40]
OWNER_IDS = [*USER_IDS[:5], 1, 1, 2**40, 99]
ARTISTS = [
    *(
        "Ana",
        "ana",
        " Ana\t",
        "Bo",
        "Ana Bo",
        "",
        "None",
        "Zo\u00e9",
        "Zoe\u0301",
        "～",
        "🎸",
    ),
    *("D'Or & <Co> \"\\$1", "{{item}}\n%s"),
]
TITLES = ["One", "one", "", "Two\r\nlines ", "x" * 3000, None]
ALBUMS = ["First", "", None]
DAYS = [
    "1969-12-28",
    "1970-01-01",
    "2024-01-07",
    "2024-01-14",
    "2024-01-20",
    "2024-01-21",
    "2024-01-27",
    "2024-01-28",
]
TIMES = [
    at(day) + timedelta(minutes=minutes, microseconds=micros)
    for day in DAYS
    for minutes in (-30, 0, 30, 60, 100)
    for micros in (0, 0, 1)
]
RUN_TIMES = [
    at("2024-01-21"),
    at("2024-01-27"),
    at("2024-01-27 00:30:00.000001"),
    at("2024-01-28"),
    at("2024-01-29"),
]
BAD_TIMES = [
    "",
    "now",
    "2024-02-30T10:00:00Z",
    "2024-01-23 10:00:00Z",
    "2024-01-23T10:00:00",
    "2024-01-23",
]
BAD_BODIES = [
    None,
    "",
    "null",
    "[]",
    "7",
    "{}",
    '{"items":null}',
    '{"items":[]}',
    '{"items":[{',
    "{'items':[]}",
]
BAD_BATCHES = [
    None,
    "",
    "[]",
    "null",
    "{}",
    '[{"name":"One"}',
    '[{"name":"One"}] x',
    '{"name":"One"}',
]
BAD_REPORTS = [
    None,
    "",
    "null",
    "7",
    "[x",
    "[] []",
    "[null]",
    '{"artist_name":"Ana","count":1}',
    "[{'artist_name':'Ana','count':1}]",
    '[["Ana",1]]',
    '[{"artist_name":5,"count":1}]',
    '[{"artist_name":"Ana","count":1.0}]',
    '[{"artist_name":"Ana","count":"1"}]',
    '[{"artist_name":"Ana"}]',
]
EMAILS = [
    None,
    "",
    " ",
    "a@mail.example",
    " A@Mail.example ",
    "b@mail.example",
    "🎸" * 256,
    "e" * 256 + " ",
]
TOKENS = ["", "fake-1", "fake-2", "fake-3", "a@mail.example"]
REPORT_DATES = [
    None,
    date(2024, 1, 10),
    *(date(2023, 12, 24) + timedelta(weeks=n) for n in range(6)),
]


def write_edge_case_export(output_dir, seed=0):
    rng = Random(seed)
    history = [_random_play(rng) for _ in range(600)]
    pages = [_page(rng, request_id) for request_id in range(260)]
    batches = [_random_batch(rng, batch_id) for batch_id in range(60)]
    signups = [_random_signup(rng, signup_id) for signup_id in range(50)]
    reports = [
        (rng.choice([None, *OWNER_IDS]), _random_report(rng), rng.choice(REPORT_DATES))
        for _ in range(200)
    ]
    return write_export(
        output_dir,
        play_history=history + rng.choices(history[:80], k=200),
        api_pages=pages + rng.choices(pages, k=40),
        staged_batches=batches + rng.choices(batches, k=15),
        signups=signups + rng.choices(signups, k=15),
        stored_reports=reports + rng.choices(reports, k=30),
        users=[
            (user_id, email, rng.choice(TOKENS))
            for user_id, email in zip(USER_IDS, rng.sample(EMAILS, 8))
        ],
        templates=[
            ("wrapped_template", None),
            ("wrapped_template", "z" + TEMPLATE),
            (
                "wrapped_template",
                "100% {{item}} $0{% for item in wrapped %}\n{{item}} %d {{item}}{% endfor %}\n",
            ),
            ("Wrapped_Template", "!"),
            ("n" * 257, TEMPLATE),
            ("n" * 257, None),
            (None, TEMPLATE),
        ],
    )


def _random_play(rng):
    return (
        rng.choice([None, *OWNER_IDS]),
        rng.choice(TITLES),
        rng.choice([None] * 6 + TIMES),
        rng.choice(ALBUMS),
        rng.choice([None, *ARTISTS]),
    )


def _random_signup(rng, signup_id):
    user_id = rng.choice([None, None, *OWNER_IDS])
    email = rng.choice(EMAILS)
    return (
        signup_id,
        user_id,
        email,
        rng.choice([None, *TOKENS]),
        rng.choice(RUN_TIMES),
    )


def _random_timestamp_text(rng):
    if rng.random() < 0.15:
        return rng.choice([None, None, *BAD_TIMES])
    tz = timezone(timedelta(minutes=rng.choice([0, 0, 330, -480])))
    return rng.choice(TIMES[-45:]).astimezone(tz).isoformat().replace("+00:00", "Z")


def _random_item(rng):
    artists = rng.choices(ARTISTS[:6], k=rng.choice([0, 1, 1, 1, 2, 3]))
    base_item = item(
        rng.choice(TITLES), _random_timestamp_text(rng), rng.choice(ALBUMS), artists
    )
    track_overrides = [
        {"album": None},
        {"album": {}},
        {"artists": None},
        {"artists": [None]},
        {"artists": [{"name": "Bo"}, {}]},
    ]
    malformed_items = [
        None,
        {},
        {**base_item, "track": None},
        *(
            {**base_item, "track": {**base_item["track"], **override}}
            for override in track_overrides
        ),
    ]
    return rng.choice(malformed_items) if rng.random() < 0.2 else base_item


def _page(rng, request_id):
    run_at = rng.choice(RUN_TIMES)
    slot = rng.choice([0, 0, 1, 1, 2, 3, 11, 12, -1])
    before_ms = int(run_at.timestamp()) * 1000 - rng.choice([0, 0, slot, 1]) * 7_200_000
    items = [_random_item(rng) for _ in range(rng.choice([1, 1, 2, 9]))]
    body = json.dumps({"items": items}, indent=rng.choice([None, 1]))
    body = (
        rng.choice([*BAD_BODIES, body + "]", f"[{body}]"])
        if rng.random() < 0.25
        else body
    )
    status = rng.choice(
        [200] * (2 if run_at == RUN_TIMES[-1] else 12) + [None, 401, 503] * 2
    )
    return (request_id, rng.choice(OWNER_IDS), run_at, slot, before_ms, status, body)


def _random_batch(rng, batch_id):
    def random_record():
        _, name, _, album, artist = _random_play(rng)
        fields = {
            "name": name,
            "played_at": _random_timestamp_text(rng),
            "album_name": album,
            "artist_name": artist,
            "x": [1],
        }
        record = {key: value for key, value in fields.items() if rng.random() < 0.9}
        return (
            rng.choice([None, 7, [record], json.dumps(record), {}])
            if rng.random() < 0.2
            else record
        )

    payload = (
        rng.choice(BAD_BATCHES)
        if rng.random() < 0.3
        else json.dumps([random_record() for _ in range(8)])
    )
    return (batch_id, rng.choice([None, *OWNER_IDS]), payload)


def _random_report(rng):
    if rng.random() < 0.3:
        return rng.choice(BAD_REPORTS)
    artist_names = [rng.choice(["Ana", "Ana", "Zoé", None]), *rng.sample(ARTISTS, 2)][
        : rng.choice([0, 1, 3, 3, 3])
    ]
    entries = [
        {"count": rng.randrange(3), "artist_name": name} for name in artist_names
    ]
    if None in artist_names and rng.random() < 0.5:
        del entries[0]["artist_name"]
    return json.dumps(
        entries, ensure_ascii=rng.random() < 0.5, sort_keys=rng.random() < 0.5
    )
