"""Row-by-row Python reference implementations, used to verify Spark job logic that SQL cannot express."""

import ast
import csv
import io
import json
import re
import warnings
from collections.abc import Callable, Iterator
from contextlib import suppress
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations, product

import regex

from jobmart.functions.text import MISSING_MARKERS
from jobmart.schemas import FLAG_COLUMNS, POSTING_COLUMNS, SALARY_COLUMNS
from tests.support import md5

UNPARSEABLE = object()


def strip(text: str) -> str:
    return regex.sub(r"^\p{White_Space}+|\p{White_Space}+\Z", "", text)


def none_if_missing(cell: str | None) -> str | None:
    return None if cell in MISSING_MARKERS else cell


def posting_key(posting: dict) -> str:
    posted_at = posting["job_posted_date"]
    posted_at_str = (
        ""
        if posted_at is None
        else posted_at.isoformat(" ", "microseconds").rstrip("0").rstrip(".")
    )
    return md5(
        "||".join(
            [posting["job_title"] or "", posting["company_name"] or "", posted_at_str]
        )
    )


def to_json(value) -> str:
    return json.dumps(value, ensure_ascii=False, allow_nan=False)


def parse_literal(text: str):
    for parse in (json.loads, ast.literal_eval):
        with suppress(Exception), warnings.catch_warnings(action="ignore"):
            to_json(parse(text)).encode()
            return parse(text)
    return UNPARSEABLE


def uniform_json(text: str) -> str:
    return text if parse_literal(text) is UNPARSEABLE else to_json(parse_literal(text))


def skill_list(text: str) -> list[str]:
    if parse_literal(text) is UNPARSEABLE:
        return list(filter(None, map(strip, text.split(","))))
    value = parse_literal(text)
    if isinstance(value, dict):
        value = sum(
            (
                list(group)
                for group in value.values()
                if isinstance(group, list | tuple)
            ),
            [],
        )
    items = value if isinstance(value, list | tuple) else [value]
    return [
        strip(item) if isinstance(item, str) else to_json(item)
        for item in items
        if item is not None
    ]


def skill_groups(cell: str | None) -> Iterator[tuple[str, list]]:
    value = parse_literal(strip(cell or ""))
    for key, group in value.items() if isinstance(value, dict) else ():
        if isinstance(key, str) and isinstance(group, list | tuple):
            yield key, [
                item if isinstance(item, str | None) else to_json(item)
                for item in group
            ]


def flag(text: str) -> bool | None:
    bool_by_token = dict.fromkeys(["true", "t", "yes", "1"], True) | dict.fromkeys(
        ["false", "f", "no", "0"], False
    )
    return bool_by_token.get(text.lower())


def timestamp(text: str) -> datetime | None:
    if re.fullmatch(
        r"(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})([ T]\d\d:\d\d:\d\d(\.\d+)?)?",
        text,
        re.ASCII,
    ):
        for date_format, time_format in product(
            ["%Y-%m-%d", "%m/%d/%Y"], ["", " %H:%M:%S", " %H:%M:%S.%f"]
        ):
            with suppress(ValueError):
                return datetime.strptime(
                    text.replace("T", " "), date_format + time_format
                )
    return None


def amount(text: str) -> Decimal | None:
    is_number = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text, re.ASCII | re.IGNORECASE
    )
    is_in_range = is_number and abs(Decimal(text)) < Decimal("99999999999999.99995")
    return (
        Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        if is_in_range
        else None
    )


def typed_posting(cells: dict) -> dict:
    parsers = {
        **dict.fromkeys(FLAG_COLUMNS, flag),
        **dict.fromkeys(SALARY_COLUMNS, amount),
        "job_posted_date": timestamp,
        "job_skills": skill_list,
        "job_type_skills": uniform_json,
    }
    posting = {name: none_if_missing(cells.get(name)) for name in POSTING_COLUMNS}
    for name, parse in parsers.items():
        text = strip(posting[name] or "")
        posting[name] = parse(text) if text else None
    return posting


def parse_csv_rows(content: str) -> list[list[str]]:
    """Parse CSV text into a header row followed by its records, skipping empty lines."""
    return list(
        filter(
            None, csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline="\n"))
        )
    ) or [[]]


def iter_csv_records(files: list[dict]) -> Iterator[tuple[int, int, dict | None]]:
    """Yield (file ID, record number, cells) per record; cells is None if the record has more fields than the header."""
    for file in files:
        header, *records = parse_csv_rows(file["content"])
        for record_number, fields in enumerate(records, 1):
            padded_fields = fields + [None] * len(header)
            cells = {
                name: none_if_missing(padded_fields[header.index(name)])
                for name in header
            }
            yield file["file_id"], record_number, (
                cells if len(fields) <= len(header) else None
            )


def find_connected_groups(nodes: list, are_linked: Callable) -> list[list]:
    """Return the connected components of the nodes by comparing every pair."""
    components = [{index} for index in range(len(nodes))]
    for a, b in combinations(range(len(nodes)), 2):
        if components[a] is not components[b] and are_linked(nodes[a], nodes[b]):
            components[a] |= components[b]
            for index in components[a]:
                components[index] = components[a]
    return [
        [nodes[index] for index in component]
        for component in set(map(frozenset, components))
    ]


def are_similar(a: set, b: set) -> bool:
    return bool(a) and 5 * len(a & b) >= 4 * len(a | b)


def collect_skill_sets(job_skills: list[dict]) -> dict[str, set[str]]:
    skills_by_job: dict[str, set[str]] = {}
    for row in job_skills:
        skills_by_job.setdefault(row["job_id"], set()).add(row["skill_id"])
    return skills_by_job
