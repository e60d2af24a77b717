"""A small edge-case dataset: nulls in most columns, hot keys, extreme values, and text that is hard to parse.

All data, including the corrupted and code-like values, is synthetic.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal

from jobmart.schemas import FLAG_COLUMNS, POSTING_COLUMNS, SALARY_COLUMNS
from tests.brute_force import posting_key
from tests.support import md5

# U+FF5E sorts before U+1F680 by code point, but after it in UTF-16.
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "\xa0a",
    "é",
    "e\u0301",
    "\uff5e",
    "\U0001f680",
    'q"r',
    "s\\",
    "t,u",
    "v\r\nw",
]
TITLES = [
    *TEXTS,
    "Engineer",
    "engineer",
    "ENGINEER",
    "Engineer||Acme",
    "12",
    "N/A",
    "long " * 8_000,
]
COMPANIES = [*TEXTS, "Acme", "Acme||", "Acme, Inc.", "ACME", "Inc"]
COMPANIES += ["Longname Works", "Longnam Works Ltd", "Longna Works"]
SKILLS = [
    *TEXTS,
    "\tsql\u3000",
    "sql",
    "SQL",
    "\x1fsql",
    *(f"tool {i}" for i in range(25)),
]
AMOUNTS = [
    None,
    None,
    *map(Decimal, ["0", "-1", "0.0001", "50000", "50000", "50000.5", "61000"]),
]
AMOUNTS += [Decimal("99999999999999.9999")]
# Samoa skipped 30 December 2011, and moved its clocks forward on 24 September of that year.
TIMES = [
    None,
    datetime(2011, 9, 24, 3, 30),
    datetime(2011, 11, 30, 12),
    datetime(2011, 12, 30, 12),
    datetime(2011, 12, 30, 12, 0, 0, 1),
    datetime(2011, 12, 31, 23, 59, 59, 120_000),
    datetime(2012, 1, 29, 12, 0, 0, 1),
    datetime(2012, 2, 29),
]

FLAG_CELLS = [
    None,
    "",
    "True",
    "FALSE",
    " yes ",
    "\u2003no\n",
    "t",
    "F",
    "1",
    "0",
    "y",
    "1.0",
    "NA",
]
DATE_CELLS = [
    *(
        None,
        "",
        " ",
        "NaN",
        "just posted",
        "2023",
        "2023-01",
        "2023-1-2",
        "2023-02-29",
        "0000-01-01",
        "13/01/2024",
    ),
    *(
        "2024-02-29",
        "02/29/2024",
        "02/29/2024T01:02:03.5",
        "\xa02011-12-30 12:00:00\t",
        "1582-10-10",
        "9999-12-31",
    ),
    *(
        "2023-01-02 24:00:00",
        "2023-01-02 03:04:60",
        "2023-01-02 03:04",
        "2023-01-02 03:04:05Z",
        "٢٠٢٣-01-02",
    ),
    *(
        "2023-01-02 03:04:05.120",
        "2023-01-02T03:04:05.123456",
        "2023-01-02 03:04:05.1234567",
        "2023-01-02 03:04:05.",
    ),
]
AMOUNT_CELLS = [
    *(
        None,
        "",
        " ",
        "nan",
        "Infinity",
        "61,500",
        "72k",
        "$5",
        "1e30",
        "1d",
        "0x10",
        "1_000",
        ".",
        "e5",
        "--1",
        "١٢",
    ),
    *(
        "90000",
        " +1.5\n",
        "-.5",
        "7.",
        "1.2E+3",
        "0.00005",
        "-0.00005",
        "0.000049",
        "1e-30",
        "00012",
    ),
    *("99999999999999.99994", "99999999999999.99995", "100000000000000"),
]
NESTED_CELLS = [
    *(
        None,
        "",
        " \n",
        "None",
        " None",
        " null",
        " NaN ",
        "[]",
        "{}",
        "()",
        "42",
        "1,2",
        "1e999",
        "'a'",
        "a",
        "a, b,,",
    ),
    *(
        "['Python', 'SQL']",
        '["A","B"]',
        '["A", "it\'s"]',
        "['it\"s', \"it's\"]",
        "[' a ', '', None, 'a']",
        "['a',]",
    ),
    *(
        "('a', 'b')",
        "['a, b']",
        "[1, True, 2.50]",
        "[['a'], {'b': None}]",
        "['a'] junk",
        "['a', 'b",
        "{'a', 'b'}",
    ),
    *(
        r"['\xe9', '\\', '\n', '\x1f']",
        r'["\u00e9", "\ud83d\ude80"]',
        r'["\ud800"]',
        r"['\q']",
    ),
    *("['a\tb']", "['a]', '[b']"),
    *(
        "{'x': ['a'], 'n': 3, 'y': ('b',)}",
        "{'x': ['a'], 'y': [], 'x': ['b']}",
        "{'x]': ['a]'], 'x]': ['b']}",
    ),
    *(
        "{'x': ['a'], 'x': 1}",
        "{1: ['a'], '': [None, 12]}",
        "{'x': ['a', 'b'], 'X': [' c ']}",
        "[b'a']",
        "[" * 300,
    ),
    "__import__('os').getcwd()",
    str({f"key {i % 35}": [str(i)] for i in range(35)})[:-1] + ", 'key 0': ['again']}",
    str([f"skill {i}" for i in range(3_000)]),
]
GROUP_DOCUMENTS = [
    *(
        None,
        "",
        "{}",
        "null",
        '["a"]',
        '"a"',
        '{"x": ["a"',
        '{"x": ["a"]} junk',
        "{'x': ['a']}",
        'say "hi"\n\x0b',
    ),
    *(
        '{"x": ["a", "sql"], "y": ["a"]}',
        '{"x": ["a"], "x": ["sql"]}',
        '{"x": ["a"], "x": null}',
        ' {"x":["A"]} ',
    ),
    *(
        '{"x": [" a ", "", null, 12, true, ["b"]], "n": 3, "t": "[\\"b\\"]"}',
        '{"": ["\\u00e9"], " x": []}',
    ),
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate all input tables deterministically from a fixed seed."""
    rng = random.Random(7)
    postings = [_make_posting(rng) for _ in range(420)]
    # Create a hot key: duplicates of one posting make up a third of the staging table.
    duplicates = [
        _make_posting(rng) | _get_natural_key(postings[0]) for _ in range(150)
    ]
    staging_rows = [*postings[:280], *duplicates, *postings[:20]]
    ordinals = rng.sample(range(-(2**40), 2**40), len(staging_rows))
    return {
        "raw_postings": [
            {"src_ord": 3 * i, **_make_raw_posting(rng, i)} for i in range(200)
        ],
        "posting_files": _make_posting_files(rng),
        "staging_jobs": [
            {"src_ord": ordinal, **row}
            for ordinal, row in zip(ordinals, staging_rows, strict=True)
        ],
        **_make_model_tables(rng, postings[200:]),
    }


def _skewed_choice(rng: random.Random, hot_value, other_values: list):
    return hot_value if rng.random() < 0.4 else rng.choice(other_values)


def _get_natural_key(posting: dict) -> dict:
    return {
        name: posting[name] for name in ("job_title", "company_name", "job_posted_date")
    }


def _make_posting(rng: random.Random) -> dict:
    typical_timestamp = datetime(2011, 9, 1) + timedelta(hours=rng.randrange(5_000))
    skills = _skewed_choice(
        rng, SKILLS[-6:], [None, [], SKILLS[-22:], rng.choices(SKILLS, k=7)]
    )
    return {
        **{name: rng.choice(TEXTS[:6]) for name in POSTING_COLUMNS},
        **{name: rng.choice([None, True, False]) for name in FLAG_COLUMNS},
        **{
            name: _skewed_choice(rng, Decimal(rng.randrange(49_990, 50_010)), AMOUNTS)
            for name in SALARY_COLUMNS
        },
        "job_title": _skewed_choice(rng, "Engineer", TITLES),
        "company_name": _skewed_choice(rng, "Acme", COMPANIES),
        "job_posted_date": _skewed_choice(rng, typical_timestamp, TIMES),
        "job_location": rng.choice(TEXTS),
        "job_country": rng.choice(TEXTS),
        "job_skills": skills
        and [*skills[rng.randrange(2) :], *rng.choices(SKILLS, k=rng.randrange(3))],
        "job_type_skills": rng.choice(GROUP_DOCUMENTS),
    }


def _make_model_tables(
    rng: random.Random, postings: list[dict]
) -> dict[str, list[dict]]:
    def make_foreign_key(name: str | None) -> str | None:
        return rng.choice([None, md5("")]) if name is None else md5(name)

    jobs, job_skills = {}, {}
    for posting in postings:
        job_id = posting_key(posting) if rng.random() < 0.9 else md5(str(rng.random()))
        company_id = make_foreign_key(posting["company_name"])
        location_id = make_foreign_key(posting["job_location"])
        if rng.random() < 0.95:
            jobs[job_id] = {
                **posting,
                "job_id": job_id,
                "company_id": company_id,
                "location_id": location_id,
            }
        for skill in posting["job_skills"] or []:
            if skill is not None:
                job_skills[job_id, skill] = {
                    "id": md5(f"{job_id}||{skill}"),
                    "job_id": job_id,
                    "skill_id": md5(skill),
                }

    locations = [
        (md5(text), text, country)
        for text in TEXTS[1:-2]
        for country in rng.sample(TEXTS, 2)
    ]
    locations.append((md5("a"), "A", "stored under another id"))
    return {
        "jobs": list(jobs.values()),
        "job_skills": list(job_skills.values()),
        "companies": [
            {"company_id": md5(name), "company_name": name}
            for name in COMPANIES[2:]
            if name != "a"
        ],
        "skills": [
            {"skill_id": md5(skill), "skill": skill}
            for skill in [*SKILLS[1:-1], "never linked"]
        ],
        "locations": [
            dict(zip(("location_id", "location_string", "country"), row, strict=True))
            for row in locations
        ],
    }


def _make_raw_posting(rng: random.Random, row_index: int) -> dict:
    def pick_round_robin(values: list):
        return values[row_index % len(values)]

    return {
        **{
            name: rng.choice([*TEXTS, "N/A", " N/A", "none", "\r", "#x", "\ufeffy"])
            for name in POSTING_COLUMNS
        },
        **{name: rng.choice(FLAG_CELLS) for name in FLAG_COLUMNS},
        "job_posted_date": pick_round_robin(DATE_CELLS),
        "salary_year_avg": pick_round_robin(AMOUNT_CELLS),
        "salary_hour_avg": rng.choice(AMOUNT_CELLS),
        "job_skills": pick_round_robin(NESTED_CELLS),
        "job_type_skills": pick_round_robin(NESTED_CELLS[::-1]),
    }


def _make_posting_files(rng: random.Random) -> list[dict]:
    extra_columns = ["scrape_ref", "Job_Title", "a.b `c`", "file_id", "", "job_title"]
    contents = [
        "",
        "\n\n",
        "job_title,only_in_header",
        '\ufeff\r\n"job_title"\r\n""\r\n \r\n\r\nlast',
    ]
    for _ in range(12):
        header = rng.sample([*POSTING_COLUMNS[:-1], *extra_columns], 15)
        records = [
            [
                _make_raw_posting(rng, rng.randrange(999)).get(name, name)
                for name in header
            ]
            for _ in range(8)
        ]
        records += [records[0][:3], [*records[1], "one too many"], [], records[2]]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(
            [header, *records]
        )
        contents.append(rng.choice(["", "\ufeff"]) + buffer.getvalue())
    contents.append(contents[-1])
    return [
        {"file_id": i, "file_name": f"{i}.csv", "content": content}
        for i, content in enumerate(contents)
    ]
