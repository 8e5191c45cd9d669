"""Finding benchmark items. The questions here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    random_text,
)
from tillmart.llm import queries
from tillmart.llm.decontamination import drop_contaminated, flag_contaminated
from tillmart.session import Scratch, create_small_dataframe

QUESTION_TEMPLATE = (
    "{0} bought {4} {6} of flour at the market and gave {1} {5} {7} of it. How much flour does {2}"
    " have left after meeting {3} on the way home?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "Mary", "Tom", "Mary", "12", "5", "kg", "kg"
)
SUM_QUESTION = "Add 17, 4, 99, 23, 8, 61, 12, 30, 5, 44, 71, 2 and 9"
SHORT_QUESTION = "Who wrote the große winter song?"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, SUM_QUESTION),
    (3, SHORT_QUESTION),
    (4, "word"),
    (5, None),
    (6, ""),
    (1, ORIGINAL_QUESTION),
]

# Case name -> (text, expected item_ids, expected reparameterised flag).
CASES = {
    "verbatim": (ORIGINAL_QUESTION, [1], False),
    "upper case": (ORIGINAL_QUESTION.upper(), [1], False),
    "title case": (ORIGINAL_QUESTION.title(), [1], False),
    "other punctuation": (
        ORIGINAL_QUESTION.replace(" ", " |\n").replace(".", "!"),
        [1],
        False,
    ),
    "thirteen words": (" ".join(ORIGINAL_QUESTION.split()[4:17]), [1], False),
    "twelve words": (" ".join(ORIGINAL_QUESTION.split()[4:16]), [], False),
    "a word added": (ORIGINAL_QUESTION.replace("gave", "then gave"), [1], False),
    "new values": (
        QUESTION_TEMPLATE.format(
            "Zoë", "Li", "Zoë", "Li", "1,200.5", "nine", "pounds", "pounds"
        ),
        [1],
        True,
    ),
    "new numbers in lower case": (
        ORIGINAL_QUESTION.lower().replace("12", "3").replace("5", "1"),
        [1],
        True,
    ),
    "one name becomes two": (
        QUESTION_TEMPLATE.format("Zoë", "Li", "Bo", "Li", "7", "3", "oz", "oz"),
        [],
        False,
    ),
    "two names become one": (
        QUESTION_TEMPLATE.format("Li", "Li", "Li", "Li", "7", "3", "oz", "oz"),
        [],
        False,
    ),
    "one unit becomes two": (
        QUESTION_TEMPLATE.format("Zoë", "Li", "Zoë", "Li", "7", "3", "oz", "miles"),
        [],
        False,
    ),
    "the same numbers": (SUM_QUESTION, [2], False),
    "just any numbers": ("Add 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12 and 13", [], False),
    "a short item and a long one": (
        f"{SHORT_QUESTION.upper()} {ORIGINAL_QUESTION}",
        [1, 3],
        False,
    ),
    "part of a short item": (SHORT_QUESTION.replace("winter", "summer"), [], False),
}


@pytest.fixture
def items(spark):
    return create_small_dataframe(
        spark, BENCHMARK_ITEMS, "item_id bigint, text string"
    ).withColumn("key", F.lit("own"))


@pytest.mark.parametrize("large", [False, True])
def test_flags_item_variants_but_not_near_misses(
    spark, items, request, without_python, large
):
    if large:
        request.getfixturevalue("as_if_large")
    texts = (
        f"{random_text(text, 30)} {text} {random_text(0, 30)}"
        for text, _, _ in CASES.values()
    )
    results = collect_by_id(
        flag_contaminated(make_documents(spark, enumerate(texts)), items)
    )
    actual = {
        case: (results[n]["item_ids"], results[n]["reparameterised"])
        for n, case in enumerate(CASES)
    }
    assert actual == {case: expected[1:] for case, expected in CASES.items()}
    assert results[0]["matched_words"] == len(ORIGINAL_QUESTION.split())


def test_flags_parameter_heavy_items_with_changed_values(spark, without_python):
    speed_question = "Convert 5 miles per hour to km per second"
    weight_question = "Tom has 5 kg, Mary has 7 kg, Tom gets 9 kg"
    items = create_small_dataframe(
        spark,
        [(1, speed_question), (2, SUM_QUESTION), (3, weight_question)],
        "item_id bigint, text string",
    )
    cases = {
        speed_question.replace("5", "7"): [1],
        "convert 12 feet per minute to cm per day": [1],
        "Convert 5 miles per hour or km per second": [],
        SUM_QUESTION.replace("61", "62").replace("30", "31"): [2],
        "Add 17, 2, 3, 4, 5, 6, 12, 8, 9, 10, 11, 12 and 9": [],
        "Li has 1 oz, Bo has 2 oz, Li gets 3 oz": [3],
        "Li has 1 oz, Bo has 2 days, Zoë gets 3 miles": [],
    }
    texts = (f"{random_text(text, 30)} {text} {random_text(0, 30)}" for text in cases)
    results = collect_by_id(
        flag_contaminated(make_documents(spark, enumerate(texts)), items)
    )
    assert {text: results[n]["item_ids"] for n, text in enumerate(cases)} == cases
    assert all(
        row["reparameterised"] == row["contaminated"] for row in results.values()
    )


def test_list_detection_runs_only_on_candidate_windows(
    spark, items, monkeypatch, capsys
):
    original_keep, plans = Scratch.keep, []

    def capture_plan_and_keep(scratch, df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_keep(scratch, df)

    monkeypatch.setattr(Scratch, "keep", capture_plan_and_keep)
    assert collect_by_id(
        flag_contaminated(make_documents(spark, [(1, SUM_QUESTION)]), items)
    )[1]["item_ids"] == [2]
    (prefilter_plan,) = (plan for plan in plans if "LeftSemi" in plan)
    post_join_plan, _, pre_join_plan = prefilter_plan.rpartition("LeftSemi")
    assert "array_remove" in post_join_plan
    assert "array_remove" not in pre_join_plan


def test_handles_edge_case_rows(spark, items, without_python):
    contaminated_rows = [
        (None, ORIGINAL_QUESTION),
        (3, ORIGINAL_QUESTION),
        (20, f"{random_text(1, 120_000)} {ORIGINAL_QUESTION}"),
    ]
    docs = make_edge_case_documents(spark, *contaminated_rows)
    results = collect_by_id(flag_contaminated(docs, items))
    assert results.keys() == {20, *dict(EDGE_CASE_ROWS)}
    assert {doc_id for doc_id, row in results.items() if row["contaminated"]} == {
        None,
        3,
        20,
    }

    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert sorted((row[:2] for row in clean_df.collect()), key=str) == sorted(
        EDGE_CASE_ROWS, key=str
    )


def test_handles_empty_tables(spark, items):
    assert flag_contaminated(make_documents(spark, []), items).isEmpty()
    assert (
        drop_contaminated(
            make_documents(spark, [(1, ORIGINAL_QUESTION)]), items.limit(0)
        ).count()
        == 1
    )


def test_matches_substring_search_on_sample_corpus(spark, medium_data):
    benchmark = queries.read_table(spark, medium_data, "benchmark")
    items = [row.text.upper() for row in benchmark.collect()]
    docs = queries.read_table(spark, medium_data, "documents").collect()
    expected = {
        row.doc_id for row in docs if any(item in row.text.upper() for item in items)
    }
    flagged_rows = (
        queries.contamination(spark, medium_data).filter("contaminated").collect()
    )
    assert {row.doc_id for row in flagged_rows} == expected != set()
