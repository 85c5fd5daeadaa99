"""Test data builders. All people, passwords, hosts and malformed documents are synthetic."""

import hashlib
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rosterline.operators.reshape import flatten
from rosterline.person import PERSON
from rosterline.sources.dataset import DELIVERY_COLUMNS

START = datetime(2025, 6, 5, tzinfo=UTC)

_ID = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_SCHEMAS = {
    "api_requests": {"request_id": _ID, "url": _TEXT, "scheduled_at": _TIME},
    "api_responses": {
        "request_id": _ID,
        "attempt": _INT,
        "answered_at": _TIME,
        "wait_ms": _INT,
        "http_status": _INT,
        "body": _TEXT,
    },
    "raw_objects": {
        "object_id": _ID,
        "object_key": _TEXT,
        "stored_at": _TIME,
        "payload": pa.binary(),
    },
    "person_records": {
        **{
            "record_id": _ID,
            "batch_id": _ID,
            "pos": _INT,
            "fetched_at": _TIME,
            "landed_at": _TIME,
        },
        **{field.name: field.type for field in to_arrow_schema(PERSON.schema)},
    },
    "nat_codes": dict.fromkeys(
        ["nat", "country", "dial_code", "postcode_shape"], _TEXT
    ),
    "match_labels": {
        "pair_id": _ID,
        "left_record_id": _ID,
        "right_record_id": _ID,
        "is_match": pa.bool_(),
    },
    "erasure_requests": {"erasure_id": _ID, "email": _TEXT, "received_at": _TIME},
    "events": {"event_id": _ID, "event_type": _TEXT, "props": _TEXT},
    **{
        f"db_{table}": dict.fromkeys(columns, _TEXT)
        for table, columns in PERSON.tables.items()
    },
}

_WORDS = [
    "Ada",
    "ada",
    " Ada ",
    "Adda",
    "Ad",
    "Zoë",
    "Zoë",
    "ЖЕНЯ",
    "женя",
    "明",
    "😀a",
    'Sam "J"',
    "a\tb\n",
    " ",
]
_NUMBERS = [
    "(0174) 644-7967",
    "0174.644.7967",
    "00801 1746447967",
    "+8011746447967",
    "000-000-0000",
    "12",
    "0174 6447967 x2",
]
_TIMES = [
    "1977-02-03T17:41:56.271Z",
    "1977-02-03T00:00:00Z",
    " 2004-02-29T23:59:59.123456Z ",
    "2003-02-29T10:00:00Z",
    "2004-13-01T10:00:00Z",
    "2004-03-01T24:00:00Z",
    "2004-03-01T10:00:60Z",
    "2004-03-01T10:00:00Z\n",
    "0000-01-01T00:00:00Z",
    "1900-01-01",
]
_DEGREES = [
    "12.5",
    "-0.25",
    " +90 ",
    "90.0001",
    "-180.0",
    "33",
    "007.50",
    "NaN",
    "1e2",
    "1,5",
    ".5",
    "5.",
    "١٢",
]
_VALUES = {
    "gender": ["female", "male", "Female"],
    "location.street.number": [1, 2, -7, 2**31 - 1],
    "location.street.name": ["Elm Row", " elm row", "Oak Lane"],
    "location.country": ["Velmarra", "VELMARRA ", "Åmbrevik"],
    "location.postcode": ["01234", "01234\n", "AB1 2CD", "ab1 2cd", "B.1-7", "Bx1-7"],
    "location.coordinates.latitude": _DEGREES,
    "location.coordinates.longitude": _DEGREES,
    "location.timezone.offset": [
        "+5:30",
        "-0:30",
        "14:59",
        " -03:00",
        "15:00",
        "+1:60",
        "1:5",
        "Z",
    ],
    "dob.date": _TIMES,
    "registered.date": _TIMES,
    "dob.age": [0, 9, 10, 41, 120, 121, -1, -(2**31)],
    "registered.age": [0, 3],
    "phone": _NUMBERS,
    "login.password": ["hunter", "Hunter", "pässword"],
    "login.salt": ["salt"],
    "login.md5": [
        hashlib.md5(b"huntersalt").hexdigest().upper(),
        hashlib.md5("pässwordsalt".encode()).hexdigest(),
    ],
    "login.sha1": [
        hashlib.sha1(b"huntersalt").hexdigest(),
        hashlib.sha1(b"huntersalt").hexdigest() + " ",
    ],
    "login.sha256": [
        hashlib.sha256(b"huntersalt").hexdigest(),
        hashlib.sha256(b"").hexdigest(),
    ],
    "nat": ["XA", "XB", "XC", "xa", "ZZ"],
}

# Malformed and edge-case documents that DuckDB's JSON reader parses as strictly as this library.
_DOCUMENTS = [
    '{"results": []}',
    '{"results": [{}]}',
    '{"results": [{"location": null, "Gender": "x", "consent": {"mail": true, "channels": []}}]}',
    '{"results": [{"location": {"postcode": 12345, "district": 7}, "cell": false, "consent": "no"}]}',
    '{"results": [{"location": {"postcode": "01234", "district": "North"}, "consent": {"mail": "true"}}]}',
    *(
        f'{{"results": [{{"dob": {{"age": {age}}}}}, {{"email": "ok@x"}}]}}'
        for age in ('"7"', "7.0", "7.5", "true", '""')
    ),
    '{"results": [{"dob": {"age": 2147483648}}, {"registered": {"age": "-3"}}, {"dob": {"age": "12B"}}]}',
    '{"results": [{"picture": 404, "login": "guest", "dob": {"age": "7"}, "location": {"street": [1, "a"]}}]}',
    '{"results": [null, 5, "", "{}", [], true, {"gender": "male"}]}',
    '{"results": null}',
    '{"results": "[]"}',
    '{"results": {"rows": []}}',
    '{"Results": [{}]}',
    '[{"results": []}]',
    '{"error": "try later"}',
    "{}",
    " null\n",
    "17",
    "",
    " ",
    "<html></html>",
    "{'results': []}",
    '{"results": [{"gender": "fem',
    '{"results": []} trailing',
]


def at(**offset) -> datetime:
    return START + timedelta(**offset)


def build_nested_record(values_by_path: dict) -> dict:
    """Build a nested record from values keyed by dotted path."""
    record = {}
    for path, value in values_by_path.items():
        *parents, leaf = path.split(".")
        node = record
        for key in parents:
            node = node.setdefault(key, {})
        node[leaf] = value
    return record


def make_person(
    record_id: int,
    fetched_at: datetime = START,
    landed_at: datetime | None = None,
    batch_id: int = 0,
    **columns,
) -> dict:
    """Build a ``person_records`` row from flat column values."""
    delivery = {
        "record_id": record_id,
        "batch_id": batch_id,
        "pos": 0,
        "fetched_at": fetched_at,
    }
    values = build_nested_record(
        {PERSON.columns[name]: value for name, value in columns.items()}
    )
    return {**delivery, "landed_at": landed_at or fetched_at, **values}


def make_raw_object(
    object_id: int, payload: str | bytes, stored_at: datetime = START
) -> dict:
    content = payload.encode() if isinstance(payload, str) else payload
    key = f"objects/{object_id}.json"
    return {
        "object_id": object_id,
        "object_key": key,
        "stored_at": stored_at,
        "payload": content,
    }


def make_envelope(*emails: str) -> str:
    return json.dumps({"results": [{"email": email} for email in emails]})


def make_df(spark, table: str, rows: list[dict]):
    return spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(_SCHEMAS[table])))


def make_flat_people_df(spark, rows: list[dict]):
    return flatten(make_df(spark, "person_records", rows), PERSON, DELIVERY_COLUMNS)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, columns in _SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_small_feed() -> dict[str, list[dict]]:
    """Build a feed of three requests: one succeeds, one succeeds on retry, and one returns no records."""
    responses = [
        (1, 1, 200, make_envelope("a@x")),
        (2, 1, 500, None),
        (2, 2, 200, make_envelope("retry@x")),
        (3, 1, 200, "{}"),
    ]
    return {
        "api_requests": [
            {"request_id": n, "url": "https://service.test", "scheduled_at": START}
            for n in (1, 2, 3)
        ],
        "api_responses": [
            {
                "request_id": request_id,
                "attempt": attempt,
                "answered_at": START,
                "http_status": status,
                "body": body,
            }
            for request_id, attempt, status, body in responses
        ],
        "person_records": [make_person(1, email="gone@x"), make_person(2, at(days=1))],
        "db_users": [{"email": email} for email in ("gone@x", "twice@x", "twice@x")],
        "erasure_requests": [
            {"erasure_id": 1, "email": "gone@x", "received_at": START}
        ],
    }


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build small versions of all input tables with many nulls, duplicates, ties, boundary values and orphaned IDs."""
    rng = random.Random(seed)

    def sample_nullable(values):
        empty = "" if isinstance(values[0], str) else None
        return rng.choices([rng.choice(values), None, empty], [8, 1, 1])[0]

    def sample_timestamp():
        return at(
            days=rng.choice([0, 1, 3, 4, 11, 16, 17]),
            minutes=rng.choice([0, 15, 59, 1439]),
        )

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * 20
        return rng.sample(rows, len(rows))

    emails = ["n/a", "a@b@c", "@x", "a b@c"]
    emails += [
        template.format(n)
        for n in range(150)
        for template in ("p{}@x.test", " P{}@X.test")
    ]
    value_pools = _VALUES | {
        "email": emails,
        "cell": _NUMBERS + [f"0{n:03}-555-0199" for n in range(300)],
        "login.uuid": [f"uuid-{n}" for n in range(150)] + ["hot"] * 50,
    }

    def make_profile():
        record = build_nested_record(
            {
                path: sample_nullable(value_pools.get(path, _WORDS))
                for path in PERSON.columns.values()
            }
        )
        return {
            key: None if rng.random() < 0.05 else value for key, value in record.items()
        }

    long_name = {"name_first": "x" * 50_000, "name_last": "y"}
    records = [
        make_person(-1),
        make_person(
            2**40, dob_date="1900-01-01", login_uuid="long", state="a\0b", **long_name
        ),
    ]
    for record_id in range(400):
        fetched_at = sample_timestamp()
        delay = timedelta(
            microseconds=rng.choice(
                [-1, 0, 3_600_000_000, 3_600_000_001, 400_000_000_000]
            )
        )
        delivery = make_person(
            record_id, fetched_at, fetched_at + delay, batch_id=rng.randrange(30)
        )
        records.append({**delivery, "pos": rng.randrange(5), **make_profile()})

    documents = _DOCUMENTS + [
        json.dumps(
            {"results": [make_profile() for _ in range(size)]},
            indent=size % 2 or None,
            ensure_ascii=size > 2,
        )
        for size in (1, 2, 3, 4) * 3
    ]
    payloads = [*documents, *documents[::3], b'{"results": ["\xff"]}', b"\xed\xa0\x80"]
    objects = [
        make_raw_object(object_id, payload, sample_timestamp())
        for object_id, payload in enumerate(payloads)
    ]
    objects += [
        make_raw_object(1000 + i, documents[-i], at(days=7 + i % 2)) for i in range(6)
    ]
    timestamps = [
        "2025-06-02 02:42:14.817700",
        "2025-06-01 23:59:59",
        "2025-02-30 10:00:00",
        "2025-06-02 02:42:14.8",
    ]
    for raw_object, timestamp in zip(objects, timestamps):
        raw_object["object_key"] = f"raw_data/people_data{timestamp}.json"

    base_urls = [
        "https://a.test/v1/",
        "HTTPS://A.test",
        "http://b.test:80/",
        "no-scheme/",
        "https:///",
    ]
    queries = [
        "?results=1",
        "?page=2&results=002",
        "?max_results=1",
        "?results=x&results=3&results=4",
    ]
    queries += ["?results=1234567890", ""]
    requests = [
        {
            "request_id": request_id,
            "url": rng.choice(base_urls) + rng.choice(queries),
            "scheduled_at": sample_timestamp(),
        }
        for request_id in range(150)
    ]
    boundary_delays_us = [-1, 0, 900_000_000, 900_000_001]
    responses = [
        {
            "request_id": request["request_id"],
            "attempt": attempt,
            "answered_at": request["scheduled_at"]
            + timedelta(microseconds=rng.choice(boundary_delays_us)),
            "wait_ms": rng.choice([None, 10_001, 10_000, *range(0, 900, 100)]),
            "http_status": rng.choice([None, 400, 599, 199, 299, 399, 600, *[200] * 8]),
            "body": sample_nullable(documents),
        }
        for request in [*requests, {"request_id": 999, "scheduled_at": START}]
        for attempt in (1, 2, 3)
        if rng.random() < 0.8
    ]

    def make_db_rows(table, **pool_overrides):
        columns = PERSON.tables[table]
        return with_duplicates(
            [
                {
                    name: sample_nullable(pool_overrides.get(name, _WORDS))
                    for name in columns
                }
                for _ in range(120)
            ]
            + [{}]
        )

    props = [
        '{"k": 7}',
        '{ "k" : -2147483648 }',
        '{"k": null}',
        '{"K": "x"}',
        '{"k": "7"}',
        '{"k": 7.0}',
    ]
    props += ["[]", "null", '{"k": 7']
    street_numbers = ["12", "12.0", "-3.0", "nan", "NaN", "1.00", " 1.0", "1.0\n"]
    return {
        "person_records": with_duplicates(records),
        "raw_objects": objects,
        "api_requests": requests,
        "api_responses": with_duplicates(responses),
        "db_users": make_db_rows("users", email=emails),
        "db_addresses": make_db_rows("addresses", street_number=street_numbers),
        "db_logins": make_db_rows("logins"),
        "db_contacts": make_db_rows(
            "contacts", phone=_NUMBERS, cell=value_pools["cell"][:12]
        ),
        "nat_codes": [
            {"nat": nat, "country": nat, "dial_code": code, "postcode_shape": shape}
            for nat, code, shape in [
                ("XA", "801", "99999"),
                ("XB", "802", "AA9 9AA"),
                ("XC", "0", "B.1-9"),
            ]
        ],
        "match_labels": [
            {
                "pair_id": pair_id,
                "left_record_id": rng.randrange(420),
                "right_record_id": rng.randrange(420),
                "is_match": rng.choice([True, False, None]),
            }
            for pair_id in range(-5, 60)
        ],
        "erasure_requests": [
            {
                "erasure_id": n,
                "email": sample_nullable(emails[:80]),
                "received_at": START,
            }
            for n in range(40)
        ],
        "events": with_duplicates(
            [
                {
                    "event_id": n,
                    "event_type": sample_nullable(_WORDS),
                    "props": sample_nullable(props),
                }
                for n in range(60)
            ]
        ),
    }
