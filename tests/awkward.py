"""Generate small input tables that consist mostly of edge cases.

All rows are synthetic, including the deliberately corrupted pages, files and model responses.
Values are drawn from small pools, so duplicate keys and sort ties are common.
"""

import csv
import io
import json
from datetime import timedelta
from random import Random

from starsift.schemas import CATEGORIES, LABELS, LEADS, REVIEW_KEY, UNLABELLED_REVIEWS
from tests.support import at

NBSP = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
MICROSECOND = timedelta(microseconds=1)
NOW = at("2024-02-01")

SKEWED_DOMAIN = "big.example"
STALE_DOMAINS = [f"stale{i}.example" for i in range(12)]
MALFORMED_DOMAINS = [
    "Big.example",
    "o'neil.example",
    "",
    " ",
    "é.example",
    "😀.example",
]
DOMAINS = [SKEWED_DOMAIN] * 12 + MALFORMED_DOMAINS + STALE_DOMAINS
NAMES = [None, None, "", " ", "Ann", "ann", "Bo", "Customer", "Ｚ", "😀", "Zoë"]
TITLES = [None, "", " ", "Good", "Bad", "100% %s"]
TEXTS = [
    None,
    "",
    f" \t\n{NBSP}{WIDE_SPACE}",
    "\N{ZERO WIDTH SPACE}",
    "ok",
    f"{EM_SPACE}The support team never answered and the refund is late.\n",
    "Die Lieferung ist sehr schnell und der Preis ist gut.",
    "サポートの対応はとても良かったです。また使いたいと思います。",
    'Use ```json fences```, "quotes" and a \\ backslash 😀 in the text',
    "1234567890 1234567890 1234567890",
    "The invoice was wrong. " * 30,
]
PAIN_POINTS = [
    None,
    "",
    " . ",
    "42",
    "Support is slow.",
    f" SUPPORT  is{NBSP}slow . .\n",
    "Support is very slow.",
    "Phone support is very slow.",
    "Phone support is very rude.",
    "Slow is support",
    "The card was charged twice.",
    "Überteuert",
]
BOUNDARY_DATES = [
    at("2010-01-01"),
    at("2015-01-01"),
    at("2023-12-01"),
    NOW,
    *[NOW - timedelta(days=days) for days in (90, 180, 365)],
]
DATES = [
    at("1969-12-31T23:59:59.5"),
    at("2099-01-01"),
    *[
        boundary + offset * MICROSECOND
        for boundary in BOUNDARY_DATES
        for offset in (-1, 0, 1)
    ],
    *[
        at(f"2024-01-{day}T{hour}:30")
        for day in (10, 11, 12, 14)
        for hour in ("00", "23")
    ]
    * 3,
]
OLD_SCRAPE_TIMES = [
    at("2023-12-31T23:59:59"),
    at("2024-01-01"),
    at("2024-01-25") - MICROSECOND,
]
SCRAPE_TIMES = [
    *OLD_SCRAPE_TIMES,
    at("2023-06-01"),
    at("2024-01-25"),
    at("2024-01-28T12:00"),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all eight input tables, keyed by table name."""
    rng = Random(seed)
    reviews = [_review(rng) for _ in range(900)]
    reviews += rng.sample(reviews, 60) + _extreme_reviews()
    keyed_reviews = [
        row for row in reviews if row["domain"] is not None and row["date_published"]
    ]
    return {
        "reviews": reviews,
        "leads": [_lead(rng) for _ in range(45)],
        "lead_files": [_lead_file(rng, i) for i in range(80)],
        "raw_pages": _raw_pages(rng, keyed_reviews),
        "staging_lines": [_staging_line(rng, i) for i in range(240)],
        "staged_reviews": [_staged_review(rng, i, keyed_reviews) for i in range(250)],
        "staged_labels": [
            _staged_label(rng, i, keyed_reviews[:150]) for i in range(400)
        ],
        "model_calls": _model_calls(rng, keyed_reviews[:150]),
    }


def _labels(rng: Random) -> dict:
    sentiments = [None] * 4 + ["negative"] * 4 + ["positive", "neutral", "Negative", ""]
    return {
        "sentiment": rng.choice(sentiments),
        "category": rng.choice(
            [None, None, "", "Billing", *CATEGORIES, *CATEGORIES[:1] * 4]
        ),
        "pain_point": rng.choice(PAIN_POINTS),
        "insight": rng.choice([None, "", "Answer calls much sooner."]),
    }


def _review(rng: Random) -> dict:
    domain = rng.choice([None, None, *DOMAINS])
    return {
        "domain": domain,
        "title": rng.choice(TITLES),
        "text": rng.choice(TEXTS),
        "star_rating": rng.choice([None, -3, 0, 6, 1, 1, 2, 2, 3, 4, 5]),
        "date_published": rng.choice([None, None, *DATES]),
        "reviewer_name": rng.choice(NAMES),
        "company_replied": rng.random() < 0.5,
        "language": rng.choice([None, "", "unknown", "en", "de"]),
        "has_text": rng.random() < 0.8,
        "scraped_at": rng.choice(
            OLD_SCRAPE_TIMES if domain in STALE_DOMAINS else SCRAPE_TIMES
        ),
        **_labels(rng),
    }


def _extreme_reviews() -> list[dict]:
    base = dict.fromkeys(UNLABELLED_REVIEWS.names + LABELS.names)
    base |= {"company_replied": False, "has_text": True, "scraped_at": at("2024-01-25")}
    long_text = {
        "domain": SKEWED_DOMAIN,
        "date_published": NOW,
        "reviewer_name": "Al",
        "text": "😀" * 3501,
    }
    return [
        base,
        base | {"date_published": at("2005-01-01"), "reviewer_name": "Al"},
        base | {"title": ""},
        base | long_text,
        *[base | {"domain": "absurd.example", "star_rating": 2**63 - 1}] * 2,
        *[
            base | {"domain": "minus.example", "star_rating": rating}
            for rating in [-1] + [0] * 7
        ],
        base | {"domain": "unrated.example"},
    ]


def _lead(rng: Random) -> dict:
    domain_variants = [
        "HTTPS://www.Big.example//",
        " www.stale1.example",
        "http://",
        "lead.example",
    ]
    names = [
        "",
        " ",
        "Acme",
        f"ACME{NBSP} ",
        "Bolt Ltd",
        *[f"Firm {n}" for n in range(25)],
    ]
    return {
        "domain": rng.choice([*DOMAINS[10:], *domain_variants, "unrated.example"]),
        "company_name": rng.choice(names),
        "industry": rng.choice([None, "", "Retail", "Retail", "Travel", "unknown"]),
        "country": rng.choice([None, "", "DE", "US"]),
        "employee_count": rng.choice([None, -1, 10]),
        "year_founded": rng.choice([None, 1999]),
    }


def _lead_file(rng: Random, file_id: int) -> dict:
    header = rng.sample(LEADS.names, 6) + rng.choice([[], [], ["note"], ["domain"]])
    header = rng.choice([header] * 9 + [header[1:], [f" {name}" for name in header]])
    texts = ["", " ", f"{NBSP}Acme\t", "A, B", 'The "Best"', "Two\r\n\nlines", "back\\"]
    texts += [SKEWED_DOMAIN, "x.example"]
    numbers = ["", " ", "+12", "007", f"{WIDE_SPACE}-3 ", str(2**63 - 1)] * 12
    numbers += [str(2**63), "1.0", "1e3", "1 000", "٣"]

    def make_csv_row() -> list[str]:
        fields = [
            rng.choice(numbers if c in LEADS.names[4:] else texts) for c in header
        ]
        return rng.choice(
            [fields] * 25 + [fields[:-1], fields + ["more"], [], [], [" "]]
        )

    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerows([header, *[make_csv_row() for _ in range(rng.randrange(6))]])
    content = buffer.getvalue()
    return {
        "file_id": file_id,
        "file_name": "leads.csv",
        "uploaded_at": rng.choice(SCRAPE_TIMES),
        "csv_text": rng.choice(
            [content] * 9 + ["", "\n" + content, content.rstrip(), content[:-4]]
        ),
    }


def _record(rng: Random, review: dict) -> object:
    valid = {
        "rating": rng.randint(1, 5),
        "title": rng.choice([*TITLES, 5]),
        "text": rng.choice([*TEXTS, ["list"]]),
        "dates": {"publishedDate": review["date_published"].isoformat()},
        "consumer": {"displayName": review["reviewer_name"]},
        "reply": rng.choice([None, None, {}, "", False, {"message": "Thanks"}]),
    }
    dates = [
        "2024-01-05",
        "2024-01-05T10:00:00",
        "2024-01-05T00:30:00.5+02:00",
        "2023",
        "2023-3-1",
    ]
    dates += ["2023-02-30", "2023-01-01T25:00:00Z", "", None, 20240105, " 2024-01-05"]
    variants = [
        valid | {"rating": rng.choice([0, 6, 5.0, "5", True, None, [5], 10**30])},
        valid | {"dates": {"publishedDate": rng.choice(dates)}},
        valid | {"dates": {"publishedDate": rng.choice(dates)}},
        valid | {rng.choice(["dates", "consumer"]): rng.choice([None, "x", []])},
        dict(rng.sample(list(valid.items()), 5)),
        rng.choice([None, 5, "text", [valid], json.dumps(valid), {}]),
    ]
    return rng.choice([valid] * 6 + variants)


def _html(rng: Random, reviews: list[dict]) -> str | None:
    records = [_record(rng, rng.choice(reviews)) for _ in range(rng.randrange(12))]
    data = {"props": {"pageProps": {"reviews": records}}}
    valid = json.dumps(
        data, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    wrong_schema = [
        '{"props": 1}',
        '{"props": {"pageProps": {"reviews": {"rating": 5}}}}',
    ]
    malformed = [
        "",
        " { } ",
        "null",
        f"[{valid}]",
        valid[:-9],
        valid + " x",
        valid + "]",
        valid * 2,
    ]
    body = rng.choice([valid] * 50 + wrong_schema * 2 + malformed)
    page = f'<script>{{}}</script><script id="__NEXT_DATA__" type="a">\n{body}</script>'
    extra_script = '<script id="__NEXT_DATA__">{"a": 1}</script>'
    return rng.choice(
        [page] * 30 + [page + extra_script] * 5 + [None, "<h1>Blocked</h1>", page[:-9]]
    )


def _raw_pages(rng: Random, keyed_reviews: list[dict]) -> list[dict]:
    fetches = []
    for domain in sorted({*DOMAINS, "lead.example", "other.example"}):
        reviews = [
            row for row in keyed_reviews if row["domain"] == domain
        ] or keyed_reviews
        last_page = rng.randint(1, 6)
        for page in range(rng.choice([0, 1, 1, 1]), last_page + 3):
            for _ in range(rng.choice([1] * 9 + [0, 2, 2, 3])):
                age = timedelta(minutes=rng.choice([0, 5, 10, 11, 16, 30]))
                fetch = {
                    "domain": domain,
                    "page": page,
                    "fetched_at": NOW - age - rng.randrange(2) * MICROSECOND,
                    "status": (
                        404
                        if page == last_page + 1
                        else rng.choice([200] * 5 + [None, 500])
                    ),
                    "html": _html(rng, reviews),
                }
                fetches.append(fetch)
    rng.shuffle(fetches)
    return [fetch | {"fetch_id": fetch_id} for fetch_id, fetch in enumerate(fetches)]


def _staging_line(rng: Random, line_id: int) -> dict:
    review = _review(rng)
    valid = {name: review[name] for name in UNLABELLED_REVIEWS.names} | {
        "domain": rng.choice(DOMAINS),
        "star_rating": rng.choice([-7, 5, 2**40]),
        "date_published": rng.choice(
            ["2024-01-05T10:00:00", "2024-01-05T10:00:00.25-03:30"]
        ),
        "scraped_at": "2024-01-31T00:00:00Z",
    }
    field = rng.choice([*valid, "extra"])
    bad_value = rng.choice(
        [None, 4.0, "4", True, [], {}, 7, "2023-02-30T00:00:00Z", "2024-01-05"]
    )
    text = json.dumps(valid)
    variants = [json.dumps(valid | {field: bad_value})] * 8 + [
        "",
        "null",
        f"[{text}]",
        text[:-1],
    ]
    variants += [json.dumps({k: v for k, v in valid.items() if k != field})] * 3 + [
        text + ",1"
    ]
    json_text = rng.choice([text] * 22 + variants)
    return {"line_id": line_id, "load_id": line_id // 2, "json_text": json_text}


def _staged_review(rng: Random, index: int, keyed_reviews: list[dict]) -> dict:
    other_review = _review(rng)
    changed_column = rng.choice(
        ["title", "text", "company_replied", "language", "reviewer_name"]
    )
    row = rng.choice(keyed_reviews[:120]) | {
        changed_column: other_review[changed_column]
    }
    return row | {
        "stage_id": (index * 7) % 251 - 20,
        "load_id": index // 20,
        "star_rating": 3 if row["star_rating"] is None else row["star_rating"],
        "scraped_at": rng.choice(SCRAPE_TIMES),
    }


def _staged_label(rng: Random, index: int, keyed_reviews: list[dict]) -> dict:
    review = rng.choice(keyed_reviews)
    delay = (
        timedelta(hours=rng.choice([0, 3, 24])) + rng.choice([-1, 0, 1]) * MICROSECOND
    )
    metadata = {
        "label_id": (index * 7) % 401,
        "staged_at": review["scraped_at"] + delay,
    }
    return review | _labels(rng) | metadata


def _model_calls(rng: Random, keyed_reviews: list[dict]) -> list[dict]:
    calls = []
    for call_id in range(90):
        batch = rng.sample(keyed_reviews, rng.randrange(5))
        overrides = [
            {},
            {},
            {"category": ["billing"]},
            {"insight": "a ``` b"},
            {"sentiment": 1, "x": 2},
        ]
        labels = [_labels(rng) | rng.choice(overrides) for _ in batch]
        payload = json.dumps(labels)
        valid = [
            payload,
            f"{NBSP}```json\n{payload}\n``` ",
            json.dumps([*labels, None]),
        ]
        invalid = [
            None,
            "```",
            f"Sure! {payload}",
            f"{payload} Done.",
            payload[:-1],
            "{}",
            "null",
        ]
        invalid += [
            json.dumps(labels[1:]),
            json.dumps([None, *labels]),
            json.dumps(["{}"] * 5),
        ]
        calls.append(
            {
                "call_id": call_id,
                "called_at": rng.choice(SCRAPE_TIMES),
                "sent_reviews": [
                    {name: row[name] for name in REVIEW_KEY} for row in batch
                ],
                "response_text": rng.choice(valid * 4 + invalid),
            }
        )
    return calls + rng.sample(calls, 15)
