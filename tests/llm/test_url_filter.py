"""Test URL rules on hand-written cases and the model on held-out URLs. All URLs are synthetic."""

import numpy as np
import pytest

from starsift.llm import url_filter
from starsift.llm.url_filter import ALLOW, BLOCK, Rule, UrlModel
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import final_plan, make_df, values

RULES = [
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(ALLOW, "tie.test", "/"),
    Rule(BLOCK, "tie.test", "/"),
]
LONG_PATH = "/" + "é" * 100_000
CASES = [
    (
        "https://A.Example.COM/en/X?q=/1#f",
        "a.example.com",
        "/en/X",
        "example.com/en/",
        BLOCK,
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("http://example.com?to=http://b.com/en/", "example.com", "", None, BLOCK),
    ("://É.test:80/a\nb#c", "É.test:80", "/a\nb", None, BLOCK),
    (f"http://tie.test{LONG_PATH}", "tie.test", LONG_PATH, "tie.test/", BLOCK),
    *[(url, "", "", None, BLOCK) for url in (None, None, "", "example.com/en/")],
]


def make_urls_df(spark, rows):
    records = [{"url": url, "blocked": blocked} for url, blocked in rows]
    return make_df(spark, "url string, blocked boolean", records)


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    block_all_model = UrlModel(np.array([0.0, 0.0, 5.0]))
    urls_df = with_conflicting_columns(
        make_urls_df(spark, [(case[0], None) for case in CASES]), "host", "verdict"
    )
    classified_df = url_filter.classify_urls(urls_df, RULES, block_all_model)
    assert values(classified_df, "url", "host", "path", "rule", "verdict") == CASES


def test_held_out_accuracy_without_python_udf_or_shuffle(spark, tmp_path):
    def make_example(i: int) -> tuple[str, bool]:
        name, page = generate_text(i, 2).split()
        # "casino" is blocked only in the host, and "pills" only in the path.
        host, path = [
            ("casino", ""),
            ("", "pills"),
            ("pills", ""),
            ("", "casino"),
            ("", ""),
        ][i % 5]
        return f"https://{name}{host}.test/{path}{page}", i % 5 < 2

    model = url_filter.train(
        make_urls_df(spark, [*map(make_example, range(600)), (None, True), ("x", None)])
    )
    make_urls_df(spark, map(make_example, range(600, 900))).write.parquet(
        held_out_dir := str(tmp_path / "unseen")
    )
    classified_df = url_filter.classify_urls(
        spark.read.parquet(held_out_dir), [], model
    )
    is_correct = [
        blocked == (verdict == BLOCK)
        for blocked, verdict in values(classified_df, "blocked", "verdict")
    ]
    assert np.mean(is_correct) > 0.98
    plan = final_plan(classified_df)
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_optimiser_converges_to_minimum():
    scales = np.array([0.01, 1, 30])

    def compute_loss_and_gradient(point: np.ndarray) -> tuple:
        return scales @ (point - 2) ** 2, 2 * scales * (point - 2)

    solution = url_filter._minimise(compute_loss_and_gradient, np.zeros(3), 60)
    assert solution == pytest.approx([2, 2, 2], abs=0.03)


def test_training_and_classification_handle_empty_input(spark):
    model = url_filter.train(make_urls_df(spark, []))
    classified_df = url_filter.classify_urls(
        make_urls_df(spark, [("a://b/c", None)]), [], model
    )
    assert values(classified_df, "verdict") == [ALLOW]
    assert (
        url_filter.classify_urls(make_urls_df(spark, []), RULES, model).collect() == []
    )
