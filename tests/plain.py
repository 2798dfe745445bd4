"""Row-by-row Python reference implementations for logic that is hard to express in SQL."""

import csv
import io
import json
import re
from datetime import datetime

from starsift.functions.text import WHITE_SPACE
from starsift.schemas import LEADS

NUMERIC_COLUMNS = ("employee_count", "year_founded")
LONG_RANGE = range(-(2**63), 2**63)


def read_lead_file(csv_text: str) -> tuple[dict, list[dict]]:
    """Parse a lead CSV and return its validation result and leads (empty if it is rejected)."""
    header, *records = [
        row for row in csv.reader(io.StringIO(csv_text, newline="")) if row
    ] or [[]]
    column_indices = {name: index for index, name in enumerate(header)}

    def make_result(verdict: str, first_bad_record: int | None = None) -> dict:
        return {
            "records": len(records),
            "verdict": verdict,
            "first_bad_record": first_bad_record,
        }

    if not records:
        return make_result("empty"), []
    if set(LEADS.names) - set(header):
        return make_result("missing_column"), []
    for record_number, record in enumerate(records, 1):
        if any(column_indices[name] >= len(record) for name in LEADS.names):
            return make_result("short_record", record_number), []

    leads = [
        {c: record[column_indices[c]].strip(WHITE_SPACE) for c in LEADS.names}
        for record in records
    ]
    for record_number, lead in enumerate(leads, 1):
        for name in NUMERIC_COLUMNS:
            value = lead[name]
            if value and not (
                re.fullmatch("[+-]?[0-9]+", value) and int(value) in LONG_RANGE
            ):
                return make_result("bad_integer", record_number), []
            lead[name] = int(value) if value else None
    return make_result("ok"), leads


def uploaded_records(lead_files: list[dict]) -> list[dict]:
    """Return the records from all valid files, oldest upload first."""
    return [
        {"file_id": file["file_id"], "record_number": record_number, **lead}
        for file in sorted(
            lead_files, key=lambda file: (file["uploaded_at"], file["file_id"])
        )
        for record_number, lead in enumerate(read_lead_file(file["csv_text"])[1], 1)
    ]


def uploaded_leads(lead_files: list[dict]) -> list[dict]:
    """Return ``uploaded_records`` with only the lead columns."""
    return [
        {name: row[name] for name in LEADS.names}
        for row in uploaded_records(lead_files)
    ]


def extract_page_records(raw_page: dict) -> list:
    """Extract the review records from a fetched page's embedded JSON."""
    script_match = re.search(
        r'<script id="__NEXT_DATA__"[^>]*>', raw_page["html"] or ""
    )
    if raw_page["status"] == 404 or not script_match:
        return []
    payload, closing_tag, _ = raw_page["html"][script_match.end() :].partition(
        "</script>"
    )
    try:
        records = json.loads(payload)["props"]["pageProps"]["reviews"]
    except (ValueError, KeyError, TypeError):
        return []
    return records if closing_tag and isinstance(records, list) else []


def get_validation_error(record: object) -> str | None:
    """Return the reason a record fails validation, or None if it is valid."""
    if not isinstance(record, dict):
        return "not_object"
    if json.dumps(record.get("rating")) not in ("1", "2", "3", "4", "5"):
        return "rating"
    try:
        datetime.fromisoformat(record["dates"]["publishedDate"])
    except (ValueError, KeyError, TypeError):
        return "date"
    return None
