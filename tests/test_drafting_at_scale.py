"""Test that drafting only broadcasts data that stays small. Reviews and labels are synthetic."""

import re
from itertools import product, takewhile
from random import Random

import pytest

from starsift.learning import drafting
from starsift.queries.learning import pain_point_drafting
from starsift.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    final_plan,
    review,
    collect_rows,
    write_inputs,
)


@pytest.fixture
def labelled_dir(tmp_path):
    rng = Random(7)
    names = ["".join(letters) for letters in product("abcd", repeat=3)]
    rows = [review(text="unheard of"), review(text="?!")]
    for i in range(300):
        topic = rng.choice(["parcel", "invoice", "hotline"])
        name = rng.choice(names)
        insight = f"Look into the {topic}{rng.choice(['', f' of {name}'])}."
        labels = {
            "sentiment": "negative",
            "pain_point": f"The {topic} failed.",
            "insight": insight,
        }
        text = f"The {topic} and {name} and {rng.choice(names)}"
        rows.append(review(domain=f"{i % 9}", text=text, **(labels if i % 5 else {})))
    return write_inputs(tmp_path, reviews=rows)


def get_broadcast_operators(plan: str) -> set[str]:
    """Return the names of the physical operators that feed a broadcast exchange."""
    nodes = [
        (len(indent), name) for indent, name in re.findall(r"(?m)^(.*?)\+- (.*)", plan)
    ]
    return {
        re.search(r"[A-Z]\w+", descendant)[0]
        for index, (depth, name) in enumerate(nodes)
        if name.startswith("BroadcastExchange")
        for _, descendant in takewhile(lambda node: node[0] > depth, nodes[index + 1 :])
    }


def test_exploded_rows_are_never_broadcast(spark, labelled_dir, monkeypatch):
    broadcast_operators = set()

    def materialize_spy(df):
        broadcast_operators.update(get_broadcast_operators(final_plan(df)))
        return materialize(df)

    monkeypatch.setattr(drafting, "materialize", materialize_spy)
    assert pain_point_drafting(spark, labelled_dir).count() == 62
    assert "FileScan" in broadcast_operators and "Generate" not in broadcast_operators


def test_drafts_do_not_depend_on_broadcast_token_limit(
    spark, labelled_dir, monkeypatch
):
    baseline_rows = collect_rows(pain_point_drafting(spark, labelled_dir))
    zero_confidence_texts = {
        row["text"] for row in baseline_rows if row["insight_confidence"] == 0
    }
    assert zero_confidence_texts == {"unheard of", "?!"} and all(
        row["insight"] for row in baseline_rows
    )
    for token_limit in 1, 100:
        monkeypatch.setattr(drafting, "_COMMON_TOKENS", token_limit)
        assert_same_rows(pain_point_drafting(spark, labelled_dir), baseline_rows)
