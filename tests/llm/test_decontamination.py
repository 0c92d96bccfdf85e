import random
from unittest import mock

import pyarrow as pa
import pytest

from playtally.llm import decontamination, queries
from playtally.llm.decontamination import (
    MatchRule,
    PassageIndex,
    decontaminate,
    find_leaks,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_key,
    documents,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import multiset, rows

ITEMS_SCHEMA = "item_id long, text string"
# A made-up benchmark question. The tests corrupt it on purpose.
QUESTION = "Which river runs through the capital of the small kingdom, and in what year was its oldest stone bridge rebuilt"


def min_edit_distance(passage, text):
    costs = [0] * (len(text) + 1)
    for done, wanted in enumerate(passage, 1):
        above, costs = costs, [done]
        for place, character in enumerate(text):
            costs.append(
                min(
                    above[place] + (character != wanted),
                    above[place + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


@pytest.mark.parametrize("hits_at_once", [500_000, 40])
@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh"])
def test_the_filter_loses_no_match_of_a_full_alignment(alphabet, hits_at_once):
    draw = random.Random(1)
    rule = MatchRule(window=30, edit_percent=15, shortest=8)

    def letters(count):
        return "".join(draw.choices(alphabet, k=count))

    def edited(text):
        for _ in range(draw.randrange(7)):
            place = draw.randrange(len(text))
            text = (
                text[:place]
                + letters(draw.randrange(2))
                + text[place + draw.randrange(2) :]
            )
        return text

    passages = [letters(draw.randint(8, 30)) for _ in range(10)] + ["a" * 30]
    texts = [
        letters(draw.choice([0, 1, 20]))
        + edited(draw.choice(passages))
        + letters(draw.choice([0, 9]))
        for _ in range(120)
    ]
    with mock.patch.object(decontamination, "_HITS_AT_ONCE", hits_at_once):
        found = list(
            zip(*PassageIndex(pa.array(passages), rule).search(pa.array(texts)))
        )
    distances = {
        (t, p): min_edit_distance(passages[p], texts[t])
        for t in range(len(texts))
        for p in range(len(passages))
    }
    expected = {
        pair: edits
        for pair, edits in distances.items()
        if edits <= rule.budget(len(passages[pair[1]]))
    }
    assert {
        (row, passage): edits for row, passage, _, _, edits in found
    } == expected and len(expected) > 50
    assert all(
        min_edit_distance(passages[p], texts[t][start:end]) == edits
        for t, p, start, end, edits in found
    )


def test_copies_rewritings_and_parts_are_found_with_their_places(spark):
    filler = " ".join(random_words(0, 100_000))
    shouted = QUESTION.upper().replace(" ", "!!\n ")
    misspelt = QUESTION.replace("capital", "capitol").replace("year", "yr")
    texts = [
        f"É… {QUESTION}?",
        shouted,
        misspelt,
        f"{filler} {QUESTION}",
        QUESTION[:85],
    ]
    texts += [QUESTION[:60], filler, *EDGE_CASE_TEXTS]
    benchmark = table(
        spark,
        ITEMS_SCHEMA,
        [(7, QUESTION), (7, QUESTION), (8, None), (9, ""), (10, "the capital")],
    )
    leaks = index_by_key(
        find_leaks(
            with_conflicting_columns(documents(spark, texts)),
            with_conflicting_columns(benchmark),
            block_passages=1,
        )
    )
    assert {number: tuple(leak[1:]) for number, leak in leaks.items()} == {
        0: (7, 31, 31, 0, 3, 3 + len(QUESTION)),
        1: (7, 31, 31, 0, 0, len(shouted)),
        2: (7, 31, 31, 3, 0, len(misspelt)),
        3: (7, 31, 31, 0, len(filler) + 1, len(texts[3])),
        4: (7, 9, 31, 4, 0, 85),
    }


@pytest.mark.parametrize("edits", [0, 4, 5])
def test_a_quote_is_judged_alike_at_every_offset_of_a_long_item(spark, edits):
    # A made-up item, whose quotes are corrupted on purpose.
    item = "".join(random.Random(2).choices("abcdefghijklmnopqrstuvwxyzé", k=1200))
    quotes = [list(item[offset : offset + 80]) for offset in range(len(item) - 79)]
    for quote in quotes:
        quote[13 : 13 * edits + 1 : 13] = "0" * edits
    docs = documents(spark, ["1" * 10 + "".join(quote) + "1" * 10 for quote in quotes])
    leaks = index_by_key(find_leaks(docs, table(spark, ITEMS_SCHEMA, [(1, item)])))
    expected = (
        dict.fromkeys(range(len(quotes)), (len(quotes), 10, 90)) if edits <= 4 else {}
    )
    assert {
        number: (leak.n_passages, leak.start, leak.end)
        for number, leak in leaks.items()
    } == expected


@pytest.mark.parametrize("at_once", [4096, 30])
@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh"])
def test_the_sliding_filter_agrees_with_a_full_alignment_of_every_passage(
    alphabet, at_once
):
    draw = random.Random(3)
    rule = MatchRule(window=20, edit_percent=15, shortest=8)
    items = ["".join(draw.choices(alphabet, k=size)) for size in (12, 21, 45, 60)] + [
        "ab" * 15
    ]
    texts = []
    for item in items * 6:
        text = item[draw.randrange(len(item) // 2) :][:32]
        for place in draw.choices(range(len(text)), k=draw.randrange(5)):
            text = (
                text[:place]
                + draw.choice(["", *alphabet])
                + text[place + draw.randrange(2) :]
            )
        texts.append(text)
    with mock.patch.multiple(
        decontamination, _HITS_AT_ONCE=at_once, _BANDS_AT_ONCE=at_once
    ):
        found = list(zip(*PassageIndex(pa.array(items), rule).search(pa.array(texts))))
    passages = [
        item[at : at + 20] for item in items for at in range(max(len(item) - 19, 1))
    ]
    distances = {
        (t, p): min_edit_distance(passages[p], texts[t])
        for t in range(len(texts))
        for p in range(len(passages))
    }
    expected = {
        pair: edits
        for pair, edits in distances.items()
        if edits <= rule.budget(len(passages[pair[1]]))
    }
    assert {
        (row, passage): edits for row, passage, _, _, edits in found
    } == expected and len(expected) > 100
    assert all(
        min_edit_distance(passages[p], texts[t][start:end]) == edits
        for t, p, start, end, edits in found
    )


def test_a_passage_counts_once_among_repeats_and_rows_that_share_an_id(spark):
    docs = table(
        spark,
        "doc_id long, text string",
        [(1, QUESTION), (1, QUESTION[:100]), (2, "ab" * 100)],
    )
    benchmark = table(
        spark, ITEMS_SCHEMA, [(None, QUESTION), (None, QUESTION[:95]), (5, "ab" * 2000)]
    )
    counts = rows(
        find_leaks(docs, benchmark), "doc_id", "item_id", "passages_found", "n_passages"
    )
    assert counts == multiset((1, None, 31, 31), (2, 5, 2, 2))


def test_a_passage_is_not_matched_across_two_documents(spark):
    docs = (
        documents(spark, [QUESTION[:50], QUESTION[51:]]).coalesce(1).orderBy("doc_id")
    )
    assert find_leaks(docs, table(spark, ITEMS_SCHEMA, [(1, QUESTION)])).collect() == []


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_rows_are_dropped_by_their_own_text(spark, max_broadcast):
    clean = [(1, "fine"), (1, "fine"), (None, "fine too"), (3, None)]
    docs = with_conflicting_columns(
        table(
            spark,
            "doc_id long, text string",
            [*clean, (1, QUESTION), (None, QUESTION * 2)],
        )
    )
    with mock.patch.object(decontamination, "MAX_BROADCAST_KEYS", max_broadcast):
        kept = decontaminate(docs, table(spark, ITEMS_SCHEMA, [(None, QUESTION)]))
    assert kept.columns == docs.columns and rows(kept, "doc_id", "text") == multiset(
        *clean
    )


def test_empty_tables(spark):
    assert (
        find_leaks(
            documents(spark, []), table(spark, ITEMS_SCHEMA, [(1, QUESTION)])
        ).collect()
        == []
    )
    assert (
        decontaminate(
            documents(spark, [QUESTION]), table(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )


def test_in_a_corpus_just_the_documents_that_quote_an_item_are_found(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, items = (
        spark.read.parquet(f"{folder}/{name}.parquet").collect()
        for name in ("documents", "benchmark")
    )
    quoted = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    assert (
        set(rows(queries.benchmark_leaks(spark, folder), "doc_id", "item_id")) == quoted
        and quoted
    )
