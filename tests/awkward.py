"""A dataset of little but edge cases. Its values and broken bodies are made up for the tests."""

import json
import random

from tests.rows import at, body, landed, make_pair, person, record, response, run

IDS = [None, -5, 0, 2**31 - 1, 2**31, -(2**31) - 1, 2**63 - 1, *[1] * 20, *range(2, 60)]
AGES = [None, -3, 0, 9, 17, 18, 20, 21, 30, 31, 40, 41, 50, 51, 59, 60, 61, 80, 81, 130]
VALID_BIRTHDAYS = [None, "2000-02-29", "2030-01-01", "1900-01-01"] + [
    f"{2024 - age}-{day}" for age in AGES[1:] for day in ("07-01", "07-02")
]
INVALID_BIRTHDAYS = [
    "",
    "1990",
    "1990-1-1",
    "1990-13-01",
    "2001-02-29",
    " 1990-01-01",
    "1990-01-01\n",
]
INVALID_BIRTHDAYS += [
    "1990-01-01T00",
    "31.12.1990",
    "0000-00-00",
    "١٩٩٠-01-01",
    "+1990-01-01",
]
EMAIL_DOMAINS = ["gmail.example"] * 8 + [
    "GMAIL.example",
    "gmail.example ",
    "gmail.example\n",
    "",
    "a.b",
]
EMAIL_DOMAINS += [
    "post.example",
    "intranet",
    "bücher.example",
    "quennell.example",
    "x-1.y.example",
]
EMAILS = [
    None,
    "",
    "none",
    "@",
    "a@",
    "@gmail.example",
    "a@b@c",
    "a@gmail.example@x",
    " Ab@c.de ",
]
EMAILS += ["ab@C.de", "É@c.de", "é@c.de"] + [
    f"p{n}@{domain}" for n in range(6) for domain in EMAIL_DOMAINS
]
COUNTRIES = ["Germany"] * 6 + [
    None,
    None,
    "",
    " ",
    "germany",
    "049",
    "49",
    "049\n",
    "a/b, c",
    "😀",
]
COUNTRIES += [
    "Türkiye",
    "Türkiye",
    "Ａ",
    "LINDAU",
    "ÖRLA",
    "__HIVE_DEFAULT_PARTITION__",
]
PHONES = [None, None, "", "unknown", "123456", "555-0100 1", "(555) 01001", "١٢٣٤٥٦٧"]
PHONES += [f"+999 100 {n:04d}" for n in range(150)]
NAMES = [
    None,
    "",
    "   ",
    "Orla",
    " orla ",
    "Örla",
    "Lin",
    "Quennell",
    "\tQuennell",
    "a.c%",
]
ZIPCODES = [None, "", "1", "10115", "10999", "😀😀😀", "\n1", "**"]
STORED_ZIPCODES = ["10***"] * 12 + [
    None,
    "",
    "***",
    "1***",
    "101***",
    "10115",
    "😀😀***",
    "\n***",
]
AGE_GROUP_LABELS = [
    None,
    "",
    "[34-43]",
    "[30-39]",
    "[60+]",
    "[18-20]",
    "[18-20]\n",
    " [60+]",
    "9",
    "[-3-6]",
]
TIMESTAMPS = [
    at(0),
    at(31, microseconds=-1),
    at(31),
    at(45),
    at(60),
    at(60, hours=13),
    at(130),
]

MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"data": []}]',
    "<html></html>",
]
MALFORMED_BODIES += [
    '{"data": [{"id": 1}',
    '{"data": []} x',
    '{"data": []}{}',
    "{'data': []}",
    "{}",
]
MALFORMED_BODIES += [
    '{"data": null}',
    '{"data": {}}',
    '{"data": "[]", "code": "7"}',
    '{"Data": []}',
]
MALFORMED_BODIES += [
    '{"data": {"id": 1}, "code": 1.5}',
    '{"data": [{"id": tru}, {"id": 2}]}',
]
MALFORMED_BODIES += [
    '{"data": ""}',
    '{"data": [], "code": 007}',
    '{"data": []},{"data": []}',
]
MALFORMED_BODIES += [
    '{"data":[{"id":1}]},null],"x":[1',
    '1],"pair":[{"data":[]}',
    '{"data":[]},{}]}',
]
MALFORMED_ELEMENTS = [
    None,
    7,
    "text",
    "",
    [],
    [{"id": 1}],
    {},
    {"ID": 3, "a.b": [1], "address": "here"},
]
MALFORMED_ELEMENTS += [
    record("7"),
    record(7.5),
    record(True),
    record({"n": 1}),
    record(2**64),
]
MALFORMED_ELEMENTS += [
    record(5, zipcode=10115, phone=5550100),
    record(6, address=None, extra=False),
]
MALFORMED_ELEMENTS += [
    record(8, address={"Country": "x"}),
    record(9, address=[]),
    record(9, address=""),
]


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)
    runs = [run(1, None, None, None), run(2, 0), run(3, 4, -1), run(4, gender="Male")]
    runs += [run(5, -1, 0, ""), run(6, 700, 7), run(7, gender="female ")]
    runs += [run(n, rng.randint(1, 12), rng.randint(1, 4)) for n in range(8, 60)]
    responses = [
        row
        for run_id in range(1, 62)
        if run_id % 11
        for row in _generate_responses(rng, run_id)
    ]
    responses += [response(6, 64 + n, text) for n, text in enumerate(MALFORMED_BODIES)]
    responses += [
        response(6, 200 + n, body(element, record(n)))
        for n, element in enumerate(MALFORMED_ELEMENTS)
    ]
    records = [
        _generate_raw_record(rng, seq) for seq in rng.sample(range(-50, 5000), 400)
    ]
    seqs = [row["seq"] for row in records] + [10**12]
    labels = [None, True, False]
    return {
        "fetch_runs": runs,
        "api_responses": _shuffle_with_duplicates(rng, responses),
        "raw_persons": _shuffle_with_duplicates(rng, records),
        "persons": [
            _generate_person(rng, person_id)
            for person_id in [-5, 1, 2**31, *range(40, 600)]
        ],
        "match_labels": [
            make_pair(n, seq, rng.choice(seqs), rng.choice(labels))
            for n, seq in enumerate(seqs[-100:] + seqs[:1] * 50, start=-20)
        ],
    }


def _shuffle_with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[-1:] * (len(rows) // 4)
    return rng.sample(rows, len(rows))


def _generate_responses(rng, run_id):
    for page_no in range(rng.randint(0, 5)):
        for attempt in rng.sample([1, 2, 3, 4], rng.randint(1, 3)):
            records = [_generate_api_record(rng) for _ in range(rng.randint(0, 4))]
            payload = json.dumps(
                {"code": rng.choice([200, 500, None]), "data": records}, indent=1
            )
            yield response(
                run_id,
                page_no,
                rng.choice(MALFORMED_BODIES) if rng.random() < 0.2 else payload,
                attempt,
                rng.choice([200, 200, 200, 200, 299, 199, 300, 500, None]),
                elapsed_ms=rng.choice([None, 5, 2**31 - 1]),
            )


def _generate_api_record(rng):
    if rng.random() < 0.03:
        return rng.choice(MALFORMED_ELEMENTS)
    birthdays = INVALID_BIRTHDAYS if rng.random() < 0.03 else VALID_BIRTHDAYS
    return record(rng.choice(IDS), **_generate_person_fields(rng, birthdays))


def _generate_person_fields(rng, birthdays):
    return {
        "firstname": rng.choice(NAMES),
        "lastname": rng.choice(NAMES),
        "email": rng.choice(EMAILS),
        "phone": rng.choice(PHONES) if rng.random() < 0.3 else None,
        "birthday": rng.choice(birthdays),
        "gender": rng.choice([None, "", "male", "female"]),
        "country": rng.choice(COUNTRIES),
        "zipcode": rng.choice(ZIPCODES),
        "street": None,
        **({"address": None} if rng.random() < 0.05 else {}),
    }


def _generate_raw_record(rng, seq):
    fields = _generate_person_fields(rng, VALID_BIRTHDAYS + INVALID_BIRTHDAYS)
    load_id = rng.choice([7] * 50 + [*range(-3, 100)])
    return landed(seq, rng.choice(IDS), load_id, rng.choice(TIMESTAMPS), **fields)


def _generate_person(rng, person_id):
    masked_values = ["****"] * 30 + [None, "Orla", "*****"]
    return person(
        person_id,
        rng.choice(AGES),
        rng.choice([None, *EMAIL_DOMAINS]),
        rng.choice(COUNTRIES),
        age_group=rng.choice(AGE_GROUP_LABELS),
        masked_name=rng.choice(masked_values),
        masked_city=rng.choice(masked_values),
        masked_zipcode=rng.choice(STORED_ZIPCODES),
        location_masked=rng.choice([True] * 20 + [False, None]),
    )
