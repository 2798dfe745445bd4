"""Test column expressions against Python's parsers and exact arithmetic."""

import csv
import hashlib
import io
import math
from fractions import Fraction

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, to_json

from starsift.functions.csv_text import csv_records
from starsift.functions.dates import parse_iso_8601, utc_day
from starsift.functions.json_values import json_scalar, parse_json
from starsift.functions.language import guess_language
from starsift.functions.numbers import percentage, rounded_quotient
from starsift.functions.text import WHITE_SPACE, clean_text, fold_sentence, has_content
from starsift.operators.answers import classify_calls
from starsift.operators.pages import extract_payloads
from starsift.operators.staging import validate_lines
from starsift.schemas import LONG, MODEL_CALLS, RAW_PAGES, STAGING_LINES
from starsift.sources.inputs import read_input
from tests.support import at, make_df, values


def assert_maps(spark, column_fn, cases: dict, data_type: str = "string") -> None:
    df = make_df(spark, f"x {data_type}", [{"x": value} for value in cases])
    assert (
        dict(zip(cases, values(df.select(column_fn(col("x")).alias("y")), "y")))
        == cases
    )


def test_white_space_matches_unicode_property():
    bmp_chars = "".join(map(chr, range(0x10000)))
    assert list(WHITE_SPACE) == regex.findall(r"\p{White_Space}", bmp_chars)


def test_clean_text_trims_only_outer_whitespace(spark):
    cases = {
        "\t hi\n": "hi",
        WHITE_SPACE: None,
        "": None,
        None: None,
        " a \n b ": "a \n b",
    }
    assert_maps(spark, clean_text, cases)


def test_has_content_is_never_null(spark):
    cases = {
        None: False,
        "": False,
        WHITE_SPACE: False,
        " a": True,
        "\N{ZERO WIDTH SPACE}": True,
    }
    assert_maps(spark, has_content, cases)


def test_fold_sentence(spark):
    cases = {
        " Too\xa0 SLOW . .\n": "too slow",
        "...": None,
        ".NET fails.": ".net fails",
    }
    assert_maps(spark, fold_sentence, cases)


def test_iso_dates_are_parsed_as_utc(spark):
    cases = {
        "2024-03-01T10:00:00.000Z": at("2024-03-01T10:00"),
        "2024-03-01T10:00:00+02:00": at("2024-03-01T08:00"),
        "2024-03-01T10:00:00.1234567": at("2024-03-01T10:00:00.123456"),
        "2024-03-01 10:30-0130": at("2024-03-01T12:00"),
        "2024-03-10T02:30:00": at("2024-03-10T02:30"),
        "2024-02-29": at("2024-02-29"),
        "20240301T1000Z": at("2024-03-01T10:00"),
        "0001-01-01": at("0001-01-01"),
    }
    assert_maps(spark, parse_iso_8601, cases)


def test_invalid_dates_parse_to_null(spark):
    cases = [
        None,
        "",
        "2024",
        "2024-3-1",
        "2023-02-29",
        "2024-0301",
        "01/03/2024",
        "0000-01-01",
    ]
    cases += [
        "2024-03-01T25:00:00Z",
        "2024-03-01T10:00:60Z",
        "2024-03-01\n",
        "2024-03-01T",
        "now",
    ]
    assert_maps(spark, parse_iso_8601, dict.fromkeys(cases))


def test_utc_day_before_the_epoch(spark):
    timestamps = [
        at("1969-12-31T23:59:59.999999"),
        at("1970-01-01"),
        at("2024-01-01T03:00"),
    ]
    assert_maps(spark, utc_day, {ts: ts.date() for ts in timestamps}, "timestamp")


def test_quotients_round_half_away_from_zero(spark):
    def reference_quotient(numerator: int, denominator: int, decimals: int) -> float:
        scaled = math.floor(
            abs(Fraction(numerator, denominator)) * 10**decimals + Fraction(1, 2)
        )
        return math.copysign(scaled, numerator) / 10**decimals

    pairs = [(n, d) for n in range(-210, 210) for d in (1, 3, 8, 16, 200, 2000)]
    pairs += [(1005 * 10**10 - 1, 10**13), (1005 * 10**10, 10**13)]
    df = make_df(
        spark, "n long, d long", [{"n": n, "d": d} for n, d in [*pairs, (1, 0)]]
    )
    n, d = col("n"), col("d")
    actual = df.select(
        rounded_quotient(n, d, 2).alias("q"), percentage(F.abs(n), d).alias("p")
    )
    expected = [
        (reference_quotient(n, d, 2), reference_quotient(100 * abs(n), d, 1))
        for n, d in pairs
    ]
    assert values(actual, "q", "p") == [*expected, (None, None)]


def test_json_must_be_exactly_one_value(spark):
    invalid = ["", "{", "{} x", "{}]", "{}, 1", "{}{}", "{'a': 1}", "[1,]", "NaN", None]
    cases = {' {"a": [1]} ': '{"a":[1]}', "null": "null", '{"a": 1, "a": 2}': '{"a":2}'}
    assert_maps(
        spark, lambda text: to_json(parse_json(text)), cases | dict.fromkeys(invalid)
    )


def test_sentinel_injection_is_rejected_in_pages_lines_and_responses(spark):
    # Synthetic injection attempts: valid JSON followed by guesses at the end-of-input sentinel.
    def inject_sentinels(value: str) -> list[str]:
        sentinels = "end of input", hashlib.sha256(value.encode()).hexdigest()
        return [f'{value},"{sentinel}"] junk' for sentinel in sentinels]

    scripts = [
        f'<script id="__NEXT_DATA__">{body}</script>'
        for body in inject_sentinels('{"a": 1}')
    ]
    pages = make_df(spark, RAW_PAGES, [{"html": html} for html in scripts])
    assert set(values(extract_payloads(pages), "outcome")) == {"malformed"}
    lines = make_df(
        spark, STAGING_LINES, [{"json_text": text} for text in inject_sentinels("{}")]
    )
    assert set(values(validate_lines(lines), "fault")) == {"not one JSON object"}
    calls = [
        {"sent_reviews": [{}], "response_text": text}
        for text in inject_sentinels("[{}]")
    ]
    assert set(
        values(classify_calls(make_df(spark, MODEL_CALLS, calls)), "outcome")
    ) == {"bad_json"}


def test_json_integers_are_not_coerced(spark):
    invalid = ["5.0", "5e0", '"5"', "true", "[5]", "null", str(2**63)]
    cases = {"5": 5, str(-(2**63)): -(2**63), **dict.fromkeys(invalid)}
    assert_maps(spark, lambda text: json_scalar(parse_json(text), LONG), cases)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text('a ,"\r\n\\é', max_size=14), min_size=60, max_size=60))
def test_csv_parsing_matches_standard_library(spark, texts):
    def parse_csv(text: str) -> list:
        return [
            record for record in csv.reader(io.StringIO(text, newline="")) if record
        ]

    assert_maps(spark, csv_records, {text: parse_csv(text) for text in texts})


def test_csv_fields_can_be_very_long(spark):
    field = 'a,"\n' * 50_000
    escaped = field.replace('"', '""')
    assert_maps(spark, csv_records, {f'x,"{escaped}"\ny': [["x", field], ["y"]]})


def test_language_detection_requires_minimum_length(spark):
    cases = {
        "The shop is the best": None,
        "The shop is the best!": "en",
        "1" * 30: None,
    }
    cases |= {None: None, "Доставка очень быстрая": "ru"}
    assert_maps(spark, guess_language, cases)


def test_unrecognised_language_does_not_default_to_english(spark):
    unknown = [
        "Schlechter Kundenservice, niemals wieder bestellen",
        "Livraison rapide, produit conforme, merci beaucoup",
        "To jest bardzo dobry sklep, a dostawa szybka",
        "Kargo çok hızlı geldi, teşekkürler",
        "ძალიან კარგი მაღაზიაა the best",
    ]
    cases = dict.fromkeys(unknown, "und") | {"Отличная IT компания, всем советую": "ru"}
    assert_maps(spark, guess_language, cases)


def test_language_detection_matches_stored_languages(spark, sample_dir):
    labelled = read_input(spark, sample_dir, "reviews").filter(
        "language <> '' AND length(text) > 20"
    )
    is_match = guess_language(col("text")).eqNullSafe(col("language"))
    assert labelled.agg(avg(is_match.cast("int"))).first()[0] > 0.95
