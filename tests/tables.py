"""Builders for synthetic rows and files that match the standard table schemas."""

import io
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
TIME = pa.timestamp("us")

_ID_COLUMNS = {"product_id": TEXT, "review_id": TEXT}
_VALUE_COLUMNS = {"star_rating": TEXT, "helpful_votes": INT, "total_votes": INT}
_ORIGIN_COLUMNS = {"marketplace": TEXT, "verified_purchase": TEXT}

SHARD_COLUMNS = {
    "customer_id": LONG,
    **_ID_COLUMNS,
    **_VALUE_COLUMNS,
    "marketplace": TEXT,
}

TABLE_SCHEMAS = {
    "reviews": {
        **SHARD_COLUMNS,
        **_ORIGIN_COLUMNS,
        "review_headline": TEXT,
        "review_body": TEXT,
        "reviewed_at": TIME,
        "received_at": TIME,
    },
    "review_files": {"path": TEXT, "content": pa.binary(), "modified_at": TIME},
    "keyed_reviews": {
        "record_id": LONG,
        "key": pa.struct(_ID_COLUMNS),
        "value": pa.struct(
            {
                "customer_id": LONG,
                **_VALUE_COLUMNS,
                "origin": pa.struct(_ORIGIN_COLUMNS),
            }
        ),
        "emitted_at": TIME,
    },
    "review_changes": {
        "change_id": LONG,
        "change_type": TEXT,
        "customer_id": LONG,
        **_ID_COLUMNS,
        **_VALUE_COLUMNS,
        "changed_at": TIME,
        "received_at": TIME,
    },
    "review_votes": {
        "vote_id": LONG,
        "review_id": TEXT,
        "voter_id": LONG,
        "is_helpful": pa.bool_(),
        "voted_at": TIME,
        "received_at": TIME,
    },
    "products": {
        "product_id": TEXT,
        "product_title": TEXT,
        "product_category": TEXT,
        "merged_into": TEXT,
        "list_price": pa.decimal128(10, 2),
        "released_on": pa.date32(),
        "in_print": pa.bool_(),
        "tags": pa.list_(TEXT),
        "dimensions": pa.struct({"page_count": INT, "weight_kg": pa.float32()}),
        "cover_digest": pa.binary(),
        "updated_at": TIME,
    },
}

# Two hours before the spring DST transition in the test session's time zone.
START_TIME = datetime(2024, 3, 10)

# Intentionally malformed ratings for testing.
CORRUPT_RATINGS = [
    "",
    " 5",
    "5\n",
    "05",
    "5.0",
    "+5",
    "0",
    "6",
    "-3",
    "N/A",
    "2147483648",
    "５",
    "٤",
    None,
]


def timestamp_at(**offset: float) -> datetime:
    """Return ``START_TIME`` plus the given offset."""
    return START_TIME + timedelta(**offset)


def make_review(**overrides) -> dict:
    """Build a valid review with no arrival delay, then apply any field overrides."""
    reviewed_at = overrides.get("reviewed_at", START_TIME)
    return {
        "customer_id": 1,
        "product_id": "A",
        "review_id": "r",
        "star_rating": "5",
        "helpful_votes": 1,
        "total_votes": 2,
        "reviewed_at": reviewed_at,
        "received_at": reviewed_at,
        **overrides,
    }


def make_change(change_id: int, change_type: str, review_id: str, **overrides) -> dict:
    """Build a CDC record whose event and arrival times default to ``change_id`` minutes after ``START_TIME``."""
    values = {} if change_type == "delete" else make_review()
    timestamps = dict.fromkeys(
        ("changed_at", "received_at"), timestamp_at(minutes=change_id)
    )
    return (
        values
        | {"change_id": change_id, "change_type": change_type, "review_id": review_id}
        | timestamps
        | overrides
    )


def make_vote(
    vote_id: int,
    review_id: str,
    voter_id: int | None,
    is_helpful: bool = True,
    **overrides,
) -> dict:
    """Build a vote whose arrival time defaults to its event time."""
    timestamps = dict.fromkeys(
        ("voted_at", "received_at"), overrides.get("voted_at", START_TIME)
    )
    vote = {
        "vote_id": vote_id,
        "review_id": review_id,
        "voter_id": voter_id,
        "is_helpful": is_helpful,
    }
    return vote | timestamps | overrides


def make_arrow_table(
    rows: Sequence[dict], schema: Mapping[str, pa.DataType] | pa.Schema
) -> pa.Table:
    """Build an Arrow table with the given schema; missing fields become null and extra fields are dropped."""
    return pa.Table.from_pylist(list(rows), pa.schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Sequence[dict], table_name: str = "reviews"
) -> DataFrame:
    """Build a DataFrame from the rows using a standard table's schema."""
    table = make_arrow_table(rows, TABLE_SCHEMAS[table_name])
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def shard(
    rows: Sequence[dict],
    schema: Mapping[str, pa.DataType] | pa.Schema = SHARD_COLUMNS,
    **options,
) -> bytes:
    """Serialize the rows to Parquet and return the file's bytes."""
    buffer = io.BytesIO()
    pq.write_table(make_arrow_table(rows, schema), buffer, **options)
    return buffer.getvalue()


def make_corrupt_shards() -> dict[str, bytes]:
    """Return intentionally corrupted copies of a valid shard, keyed by corruption type."""
    valid_shard = shard([make_review()])
    footer_length = int.from_bytes(valid_shard[-8:-4], "little")

    def with_footer_length(declared_length: int) -> bytes:
        return (
            valid_shard[:-8]
            + declared_length.to_bytes(4, "little", signed=True)
            + b"PAR1"
        )

    return {
        "empty": b"",
        "only_magic": b"PAR1",
        "cut_off": valid_shard[:-20],
        "wrong_trailing_magic": valid_shard[:-4] + b"NOPE",
        "overlong_footer": with_footer_length(len(valid_shard) - 7),
        "negative_footer": with_footer_length(-1),
        "no_footer": with_footer_length(0),
        "garbled_footer": valid_shard[: -8 - footer_length]
        + b"\xff" * footer_length
        + valid_shard[-8:],
    }


def write_files(root: Path, files: Mapping[str, bytes]) -> str:
    """Write the files under the root directory and return its path."""
    root.mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write every standard table to a data directory; tables not provided are written empty."""
    return write_files(
        data_dir,
        {
            f"{name}.parquet": shard(tables.get(name, []), TABLE_SCHEMAS[name])
            for name in TABLE_SCHEMAS
        },
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a standard table's rows without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_archived_shards(data_dir: str, prefix: str) -> dict[str, pa.Table | None]:
    """Read the ``review_files`` shards under a prefix, keyed by path; shards Arrow cannot read map to None."""
    shards = {}
    for file in read_rows(data_dir, "review_files"):
        if file["path"].startswith(prefix) and file["path"].endswith(".parquet"):
            try:
                shards[file["path"]] = pq.ParquetFile(
                    io.BytesIO(file["content"])
                ).read()
            except (pa.ArrowException, OSError):
                shards[file["path"]] = None
    return shards


def generate_skewed_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate random tables with nulls, duplicates and skew: each hot key covers about a third of the rows."""
    rng = random.Random(seed)

    def choose_skewed(values: Sequence):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def generate_arrival_time(event_time: datetime) -> datetime:
        delay = rng.choice(
            [0, 0, 1, 3600, 168 * 3600, 168 * 3600 + 1e-6, 90 * 86400, -1]
        )
        return event_time + timedelta(seconds=delay)

    def generate_event_time() -> datetime:
        return timestamp_at(
            days=choose_skewed([0, 1, 7, 28, 29, -70, 60, 120, 270]),
            minutes=choose_skewed([150, 0, 30, 60, 91, 180]),
        )

    product_ids = [f"P{i}" for i in range(30)] + ["p1", "P1 ", "", "é", "😀", "～"]
    phrases = ["Café isn't cafe\u0301. ", "<br/>GOOD good 2go ", "表紙 😀", ""]
    review_ids = [f"R{i}" for i in range(150)]
    customer_ids = [2**40 + i for i in range(25)] + [-1, None]

    def generate_review() -> dict:
        reviewed_at = generate_event_time()
        row = {
            "customer_id": choose_skewed(customer_ids),
            "product_id": choose_skewed(product_ids),
            "review_id": choose_skewed(review_ids),
            "star_rating": rng.choice(list("12345") * 10 + CORRUPT_RATINGS),
            "helpful_votes": rng.choice([0, 1, 1, 2, 3, 7, -1, 2**31 - 1]),
            "total_votes": rng.choice([0, 1, 2, 3, 3, 7, 10, -1, 2**31 - 1]),
            "marketplace": choose_skewed(["US", "us", "UK", "UK "]),
            "verified_purchase": rng.choice(["Y", "N", "y", "n", ""]),
            "review_headline": rng.choice(["Good", "BAD!", ""]),
            "review_body": rng.choice(phrases) * rng.choice([1, 8, 90]),
            "reviewed_at": reviewed_at,
            "received_at": generate_arrival_time(reviewed_at),
        }
        return {
            name: None if rng.random() < 0.05 else value for name, value in row.items()
        }

    def generate_change(change_id: int) -> dict:
        change_type = rng.choice(["insert", "update", "update", "delete"])
        changed_at = generate_event_time()
        values = {} if change_type == "delete" else generate_review()
        values.update(
            review_id=choose_skewed([*review_ids, "new"]),
            changed_at=changed_at,
            received_at=generate_arrival_time(changed_at),
        )
        return make_change(change_id, change_type, **values)

    def generate_vote(vote_id: int) -> dict:
        voted_at = generate_event_time()
        vote_args = (
            choose_skewed([*review_ids, "unknown"]),
            choose_skewed(customer_ids),
            rng.random() < 0.7,
        )
        return make_vote(
            vote_id,
            *vote_args,
            voted_at=voted_at,
            received_at=generate_arrival_time(voted_at),
        )

    def generate_keyed_review(record_id: int) -> dict:
        row = generate_review()
        key, value, origin = (None if rng.random() < 0.1 else row for _ in range(3))
        return {
            "record_id": record_id,
            "key": key,
            "value": value and value | {"origin": origin},
            "emitted_at": START_TIME,
        }

    def generate_product(product_id: str) -> dict:
        return {
            "product_id": product_id,
            "product_title": rng.choice(["", " Title ", None]),
            "product_category": choose_skewed(["Travel", "Travel ", "Poésie", None]),
            "merged_into": rng.choice([None, "unknown", product_id, *product_ids[:20]]),
            "list_price": rng.choice([Decimal("0.10"), Decimal("99999999.99"), None]),
            "released_on": rng.choice([date(1925, 4, 10), None]),
            "in_print": rng.choice([True, False, None]),
            "tags": rng.choice([[], ["a", None, "", "a"], [None], None]),
            "dimensions": rng.choice([{"page_count": 3, "weight_kg": 0.1}, {}, None]),
            "cover_digest": rng.choice([b"", b"\x00\xfe", None]),
            "updated_at": rng.choice([generate_event_time(), None]),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 10)

    return {
        "reviews": add_duplicates(
            [make_review(product_id="P0"), *(generate_review() for _ in range(600))]
        ),
        "review_changes": add_duplicates([generate_change(i) for i in range(200)]),
        "review_votes": add_duplicates([generate_vote(i) for i in range(1200)]),
        "keyed_reviews": [generate_keyed_review(i) for i in range(100)],
        "products": [
            generate_product(product_id)
            for product_id in [*product_ids[:25], *product_ids[-3:], "unreviewed"]
        ],
    }
