"""Generate a small dataset in which nearly every value is an edge case.

All data here, including the deliberately malformed JSON, is synthetic.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from shelfmark.schemas import ENTITIES, ENTITY_FIELDS
from tests.support import (
    VALID_RECORDS,
    utc_timestamp,
    make_bronze_file_row,
    day,
    append_parquet_file,
    response,
    make_valid_responses,
)

NAN, INFINITY = float("nan"), float("inf")
DAYS = [day(24), day(25), day(28), day(31)]
IDS = [
    None,
    "",
    " 1",
    "01",
    "é",
    "😀",
    "～",
    "a/b=c",
    "null",
    "unknown",
    "x" * 300,
    *map(str, range(1, 25)),
]
GENRES = [
    None,
    "",
    "a/b",
    "~other",
    "__HIVE_DEFAULT_PARTITION__",
    "007",
    "7",
    "g" * 300,
    "1",
    "2",
    "3",
    "4",
]
SEARCHABLE_TEXTS = [" The\nNight ", "the long night", "ÉLVAN River", "100% (a_b) .*"]
JSON_LIKE_TEXTS = ['{"id": 1}', "true", ":", "5:", "\\"]
DIRTY_TEXTS = ["a\r\n\tb\u200d\x00\x7f", "Журвел 霧灯 😀x", " padded\t"]
TEXTS = [
    None,
    "",
    "  ",
    *SEARCHABLE_TEXTS,
    *DIRTY_TEXTS,
    *JSON_LIKE_TEXTS,
    "y" * 99,
    "z" * 100,
    "w" * 500,
]
TIMES = [
    None,
    "",
    "unknown",
    "2024-01-30",
    "2024-01-30 10:00:00",
    "2023-02-29T10:00:00",
    "2024-01-30T24:00:00",
    "2024-01-30T10:00:00\n",
    "2024-02-01T00:00:00",
    "2024-02-01T00:00:00.000001",
    "2024-01-02T00:00:00Z",
    "2024-01-01T23:59:59.999999",
    "2023-12-31T23:30:00-01:00",
    "2024-01-01T00:30:00+05:30",
    "2023-12-03T00:00:00",
    "2023-03-12T02:30:00",
    "2024-01-24T00:00:00",
    "2024-01-28T12:00:00.5Z",
    "2024-01-28T13:00:00.5+01:00",
]
VALID_ISBNS = [
    "0306406152",
    "0-306-40615-2",
    "080442957x",
    "080442957X",
    "9780743273565",
    "978\xa00743273565",
]
INVALID_ISBNS = [
    None,
    "",
    "X306406152",
    "0000000000",
    "12345",
    "9780743273566",
    "\u0660" * 10,
]
ISBNS = [*VALID_ISBNS, *INVALID_ISBNS, *(f"{number:010d}" for number in range(1, 30))]
RATINGS = [
    None,
    NAN,
    INFINITY,
    -1.0,
    0.99,
    1.0,
    2.5,
    3.0,
    3.08,
    3.995,
    4.0,
    4.0,
    4.7,
    5.0,
    5.0,
    5.01,
]
COUNTS = [None, -5, 0, 100, 101, 999, 1000, 1000, 2**31 - 1]
JSON_NUMBERS = [
    0,
    -1,
    4,
    5.0,
    4.7,
    -0.5,
    5.5,
    1999.9,
    1234567890,
    3000000000,
    11906000.5,
    10**20,
]
NUMBER_LIKE_TEXTS = [
    "4",
    "+4",
    "4.7",
    "-3",
    " 4",
    "4.",
    "1e2",
    "NaN",
    "1,204",
    "0306406152",
    "[1]",
]
OTHER_VALUES = [
    None,
    True,
    False,
    [4],
    {"stars": 4},
    "1903-06-25",
    "1903-02-30",
    " padded\t",
    "z" * 100,
    "w" * 500,
]
JSON_VALUES = [
    json.dumps(value, ensure_ascii=False)
    for value in JSON_NUMBERS
    + NUMBER_LIKE_TEXTS
    + OTHER_VALUES
    + SEARCHABLE_TEXTS
    + JSON_LIKE_TEXTS
]
JSON_IDS = [
    "null",
    "1",
    '"1"',
    "2",
    '"3"',
    '"null"',
    '""',
    "7.5",
    "11906000.5",
    "true",
    '"é"',
    '"a\\"b"',
]
JSON_AUTHORS = [
    "null",
    "[]",
    '"Various"',
    '["Ann", null, {"id": 7, "name": 8}, {}, 5]',
    '{"id": 1}',
    '["{\\"id\\":1}"]',
]
MALFORMED_DOCUMENTS = [
    "",
    " ",
    "null",
    "[]",
    '{"KEY": [',
    '{"KEY": [{}]} tail',
    "{'KEY': [{}]}",
    '[{"KEY": [{}]}]',
]
DOCUMENTS_WITHOUT_RECORDS = [
    "{}",
    '{"KEY": null}',
    '{"KEY": []}',
    '{"KEY": "[{}]"}',
    '{"KEY": {"id": 1}}',
    '{"metadata": 3}',
]


def write_edge_case_data(data_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    choice = rng.choice
    append_parquet_file(
        data_dir,
        "book_records",
        _generate_landed_records(rng, 120, IDS, lambda: _book(rng)),
    )
    append_parquet_file(
        data_dir,
        "author_records",
        _generate_landed_records(rng, 40, IDS[:20], lambda: _random_author(rng)),
    )
    append_parquet_file(
        data_dir,
        "review_records",
        _generate_landed_records(
            rng, 500, IDS + list(map(str, range(200))), lambda: _random_review(rng)
        ),
    )
    append_parquet_file(
        data_dir,
        "genre_records",
        _generate_landed_records(
            rng,
            40,
            GENRES[:-1],
            lambda: {"name": choice(TEXTS), "parent_id": choice(GENRES)},
        ),
    )
    append_parquet_file(
        data_dir,
        "book_genres",
        [{"book_id": choice(IDS), "genre_id": choice(GENRES)} for _ in range(50)],
    )
    append_parquet_file(
        data_dir,
        "book_lookups",
        [{"book_id": choice(IDS + ["absent"])} for _ in range(40)],
    )
    append_parquet_file(
        data_dir,
        "book_vectors",
        [{"book_id": book_id, "embedding": _random_vector(rng)} for book_id in IDS[1:]],
    )
    append_parquet_file(
        data_dir, "saved_searches", [_random_search(rng) for _ in range(90)]
    )
    append_parquet_file(data_dir, "api_responses", _random_responses(rng))
    append_parquet_file(data_dir, "bronze_files", _random_bronze_files(rng))


def _generate_landed_records(
    rng: random.Random, count: int, ids: list, make_fields
) -> list[dict]:
    fetch_times = [
        None,
        utc_timestamp(23, 23, 59, 59, 999999),
        utc_timestamp(25),
        utc_timestamp(25, 0, 10),
        utc_timestamp(27, 12),
        utc_timestamp(31),
        utc_timestamp(31, 23, 59, 59, 5),
    ]
    rows = [
        {
            "record_id": record_id,
            "id": rng.choice(ids),
            "ingestion_timestamp": rng.choice(fetch_times[: 4 + day_idx]),
            "ingestion_date": DAYS[day_idx],
            **make_fields(),
        }
        for record_id in range(count)
        for day_idx in [rng.randrange(len(DAYS))]
    ]
    return rows + rng.sample(rows, count // 10)


def _book(rng: random.Random) -> dict:
    choice = rng.choice
    authors = [
        choice(
            [
                None,
                {"id": choice(IDS), "name": choice(TEXTS)},
                {"id": "1", "name": "Ann"},
            ]
        )
        for _ in range(4)
    ]
    return {
        **{
            name: choice(TEXTS)
            for name in ("title", "publisher", "description", "image_url")
        },
        **{
            name: choice(COUNTS)
            for name in ("ratings_count", "text_reviews_count", "num_pages")
        },
        "isbn": choice(ISBNS),
        "isbn13": choice(ISBNS),
        "authors": choice([None, [], authors[:1], authors, authors]),
        "average_rating": choice(RATINGS),
        "publication_year": choice(
            [None, -1, 999, 1000, 1500, 1950, 1950, 2000, 2024, 2024, 2024, 2100, 2101]
        ),
        "publication_month": choice([None, -1, 0, 2, 2, 12, 13]),
        "publication_day": choice([None, 0, 1, 2, 29, 31, 100]),
        "language_code": choice([None, "", "eng", "ENG", " ", "unknown"]),
    }


def _random_author(rng: random.Random) -> dict:
    born_at = rng.choice(
        [
            None,
            "1903-06-25",
            "1903-6-25",
            "1903-02-30",
            "1582-10-10",
            "0800-01-01",
            "1903-06-25\n",
        ]
    )
    counts = {"works_count": rng.choice(COUNTS), "ratings_count": rng.choice(COUNTS)}
    return {
        "name": rng.choice(TEXTS),
        "born_at": born_at,
        "average_rating": rng.choice(RATINGS),
        **counts,
    }


def _random_review(rng: random.Random) -> dict:
    values_by_field = {
        "book_id": IDS + ["absent"],
        "user_id": IDS[:12],
        "rating": RATINGS,
        "body": TEXTS,
        "likes_count": COUNTS,
    }
    return {
        name: rng.choice(values)
        for name, values in {
            **values_by_field,
            "created_at": TIMES,
            "updated_at": TIMES,
        }.items()
    }


def _random_vector(rng: random.Random) -> list | None:
    valid_vector = [rng.gauss(0, 1) for _ in range(32)]
    invalid_vectors = [
        [*valid_vector[1:], invalid_value] for invalid_value in (None, NAN, -INFINITY)
    ]
    extreme_vectors = [
        [value * scale for value in valid_vector] for scale in (1e30, 1e-30)
    ]
    return rng.choice(
        [
            None,
            [],
            valid_vector[1:],
            [0.0] * 32,
            *invalid_vectors,
            *extreme_vectors,
            *[[1.0] * 32, [2.0] * 32, valid_vector] * 4,
        ]
    )


def _random_search(rng: random.Random) -> dict:
    return {
        "kind": rng.choice(["title", "title", "author", "semantic", "other"]),
        "term": rng.choice(
            [
                None,
                "",
                " ",
                "e",
                "%",
                "_b",
                ".*",
                " NIGHT ",
                "élvan r",
                "😀x",
                "журвел",
                "\n",
                "zz",
            ]
        ),
        "page": rng.choice([None, -1, 0, 1, 1, 2, 2**31 - 1]),
        "per_page": rng.choice([None, 0, 1, 2, 2**31 - 1]),
        "embedding": _random_vector(rng),
    }


def _random_json_records(rng: random.Random, entity: str, count: int) -> str:
    def random_value(name: str) -> str:
        if name.endswith(("_at", "_timestamp")) and name != "born_at":
            return json.dumps(rng.choice([*TIMES, 5]))
        return rng.choice(
            {"id": JSON_IDS, "book_id": JSON_IDS, "authors": JSON_AUTHORS}.get(
                name, JSON_VALUES
            )
        )

    def random_record() -> str:
        field_names = [
            *ENTITY_FIELDS.get(entity, ["id"]),
            "ingestion_timestamp",
            "source",
            "binding",
            "ID",
            "a.b",
        ]
        return (
            "{"
            + ", ".join(
                f'"{name}": {random_value(name)}'
                for name in field_names
                if rng.random() < 0.85
            )
            + "}"
        )

    invalid_records = [
        "null",
        "7",
        '"removed"',
        '"{\\"id\\": 1}"',
        "[]",
        '[{"id": 1}]',
        "{}",
    ]
    return (
        "["
        + ",\n".join(
            random_record() if rng.random() < 0.85 else rng.choice(invalid_records)
            for _ in range(count)
        )
        + "]"
    )


def _random_responses(rng: random.Random) -> list[dict]:
    rows = (
        make_valid_responses(utc_timestamp(24, 23, 50))
        + make_valid_responses(utc_timestamp(25))
        + make_valid_responses(utc_timestamp(25, microsecond=500))
        + make_valid_responses(utc_timestamp(26))[1:]
    )
    stale_review = {
        **VALID_RECORDS["reviews"],
        "id": 7,
        "rating": True,
        "source": "elsewhere",
        "ingestion_timestamp": None,
    }
    rows.append(
        response(
            utc_timestamp(25),
            "reviews",
            [stale_review, {**stale_review, "id": "7"}],
            fetched_at=utc_timestamp(26, 6, 0, 0, 1),
        )
    )
    for entity in (*ENTITIES, "shelves", "Books"):
        bodies = [
            f'{{"{entity}": {_random_json_records(rng, entity, 40)}}}',
            None,
            *MALFORMED_DOCUMENTS,
            *DOCUMENTS_WITHOUT_RECORDS,
        ]
        for body, status in [
            (bodies[0], 500),
            (bodies[0], None),
            *((body, 200) for body in bodies),
        ]:
            run_ts = utc_timestamp(rng.choice([27, 29]), rng.choice([0, 23]))
            overrides = {
                "http_status": status,
                "fetched_at": run_ts + timedelta(seconds=rng.choice([-0.5, 1.5])),
            }
            rows.append(
                response(
                    run_ts,
                    entity,
                    [],
                    body=body and body.replace("KEY", entity),
                    **overrides,
                )
            )
    search_results = '[{"best_book": {"id": 7.5, "title": 5}}, {"best_book": "x"}, {"best_book": {}}, {}, null, 3]'
    for body in (
        f'{{"search": {{"results": {search_results}}}}}',
        '{"search": []}',
        '{"search": {"results": null}}',
    ):
        rows.append(
            response(
                utc_timestamp(30),
                "search",
                [],
                body=body,
                search_query=rng.choice(TEXTS),
            )
        )
    return rows


def _random_bronze_files(rng: random.Random) -> list[dict]:
    rows = []
    for entity in (*ENTITIES, "other/entity"):
        for ingestion_date in DAYS[:2] * 2:
            record_count = rng.choice(["12", "12", "12.0", '"12"', "3"])
            data_type = rng.choice([f'"{entity}"', "5", "null"])
            metadata = f'{{"record_count": {record_count}, "data_type": {data_type}}}'
            rows.append(
                make_bronze_file_row(
                    ingestion_date,
                    entity,
                    f'{{"metadata": {metadata}, "data": {_random_json_records(rng, entity, 12)}}}',
                )
            )
    for document in MALFORMED_DOCUMENTS + DOCUMENTS_WITHOUT_RECORDS:
        rows.append(
            make_bronze_file_row(
                rng.choice(DAYS), rng.choice(ENTITIES), document.replace("KEY", "data")
            )
        )
    return [*rows, make_bronze_file_row(DAYS[2], "books", [])]
