"""Generate small synthetic test tables with a high proportion of edge cases.

One hot key accounts for a third of each log. Timestamps cluster around boundaries that jobs depend
on, keys span multiple shards, sequence numbers repeat across shards, and many payloads are unusual
or malformed.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tidelog.sources.inputs import LOG_TABLES
from tidelog.topics import INPUT_TOPICS, LOGIN_JOB, ORDER_JOB, Field, Topic

KEYS = ["", " ", "1", "01", "true", "null", "a", "A", "a "]
KEYS += ["é", "e\N{COMBINING ACUTE ACCENT}", "\N{FULLWIDTH TILDE}", "🌿"]
KEYS += ['say "hi"', "back\\slash", "[1]", "{x", *(f"k{i}" for i in range(25))]
NAMES = [None, "", "Alder", "Alder", "Apex", " Alder "]
NAMES += ['{"name":"Alder"}', "tab\tand\nline", "Å🌿\x01"]
MALFORMED_PAYLOADS = [
    "",
    " ",
    "7",
    '"text"',
    "[]",
    "{",
    "{'a':1}",
    '{"a":1,}',
    '{"a":NaN}',
    "NULL",
]
INVALID_UTF8_BYTES = [
    b"\xff",
    b"a\xe9b",
    b"\xe2\x82",
    b"\xf0\x9f\x8c",
    b"\xc0\xaf",
    b"\xed\xa0\x80",
]

_BASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
    datetime(2024, 11, 3, 4, tzinfo=UTC),
    datetime(2025, 1, 10, 12, tzinfo=UTC),
    datetime(2025, 2, 1, tzinfo=UTC),
    datetime(2025, 2, 15, tzinfo=UTC),
    datetime(2025, 2, 21, 7, tzinfo=UTC),
    datetime(2025, 3, 1, tzinfo=UTC),
    datetime(2025, 3, 9, 5, 30, tzinfo=UTC),
]
_TIMESTAMP = pa.timestamp("us", "UTC")
_POSITION_FIELDS = [("shard", pa.int32()), ("seq", pa.int64()), ("ts", _TIMESTAMP)]
_HEADER = pa.struct([("header_key", pa.string()), ("header_bytes", pa.binary())])
_SCHEMAS = {
    "broker_fetch": [
        ("topic", pa.string()),
        *_POSITION_FIELDS,
        ("key_bytes", pa.binary()),
        ("payload_bytes", pa.binary()),
        ("headers", pa.list_(_HEADER)),
    ],
    "customer_snapshot": [("customer_id", pa.string()), ("customer_name", pa.string())],
    "read_positions": [
        ("job_name", pa.string()),
        ("topic", pa.string()),
        ("shard", pa.int32()),
        ("next_seq", pa.int64()),
        ("committed_at", _TIMESTAMP),
    ],
}
_LOG_SCHEMA = [("record_key", pa.string()), ("payload", pa.string()), *_POSITION_FIELDS]
_FIRST_SEQ = 2**53


def write_tables(output_dir: Path, rows: int, seed: int = 7) -> str:
    """Write all input tables, with `rows` records per log, and return the output directory."""
    rng = random.Random(seed)
    tables = {table: _log(rng, topic, rows) for topic, table in LOG_TABLES.items()}
    tables["broker_fetch"] = _fetch(rng, rows // 3)
    tables["customer_snapshot"] = [
        (key, rng.choice(NAMES)) for key in ["hot", *KEYS][:rows:2]
    ]
    tables["read_positions"] = [_random_commit(rng, rows) for _ in range(rows // 10)]
    for table_name, table_rows in tables.items():
        write_table(output_dir, table_name, table_rows)
    return str(output_dir)


def write_table(output_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Write one input table to Parquet from tuples in schema order."""
    schema = pa.schema(_SCHEMAS.get(table_name, _LOG_SCHEMA))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{table_name}.parquet"
    )


def _log(rng: random.Random, topic: Topic, rows: int) -> list[tuple]:
    positions = sorted(rng.sample(range(2 * rows), rows))
    records = []
    for i, position in enumerate(positions):
        key = None if rng.random() < 0.05 else _key(rng)
        seq, shard = divmod(position, 4)
        ts = _random_timestamp(rng, i / rows)
        records.append(
            (key, _random_payload(rng, topic, key), shard, _FIRST_SEQ + seq, ts)
        )
        if i and rng.random() < 0.08:
            key, payload, _, _, ts = rng.choice(records[-200:])
            records[-1] = (key, payload, shard, _FIRST_SEQ + seq, ts)
    rng.shuffle(records)
    return records


def _key(rng: random.Random) -> str:
    return "hot" if rng.random() < 0.35 else rng.choice(KEYS)


def _random_timestamp(rng: random.Random, progress: float) -> datetime:
    base_index = int(progress * len(_BASE_TIMESTAMPS))
    if rng.random() < 0.08:
        base_index = rng.randrange(base_index + 1)
    offset = timedelta(
        seconds=rng.choice([0, 5, 1800, 3600]), microseconds=rng.randint(-1, 1)
    )
    return _BASE_TIMESTAMPS[base_index] + offset


def _random_payload(rng: random.Random, topic: Topic, key: str | None) -> str | None:
    draw = rng.random()
    if draw < 0.15:
        return rng.choice([None, None, "null", " null\n"])
    if draw < 0.21:
        return rng.choice(MALFORMED_PAYLOADS)
    members = [
        (field.json_name, _random_field_value(rng, field)) for field in topic.fields
    ]
    if rng.random() < 0.9:
        members[0] = (members[0][0], key)
    if draw < 0.45:
        name = rng.choice(
            [members[0][0], members[-1][0], members[0][0].upper(), "", 'e"xtra']
        )
        value = rng.choice([None, 1, True, "[1]", [1], {"a": {"b": None}}])
        members.insert(rng.randint(0, len(members)), (name, value))
    elif draw < 0.5:
        members.pop(rng.randrange(len(members)))
    ensure_ascii = rng.random() < 0.2
    padding = rng.choice(["", "", "", " \n"])
    serialized = (
        f"{json.dumps(k)}:{padding}{json.dumps(v, ensure_ascii=ensure_ascii)}"
        for k, v in members
    )
    return f"{padding}{{{','.join(serialized)}}}{padding}"


def _random_field_value(rng: random.Random, field: Field) -> object:
    if field.allowed:
        return rng.choice([*field.allowed * 8, None, "raised"])
    if field.is_integer:
        return rng.choice([0, 1, 1, 2, 2, 3, 4, -1, 2**40, 2**63, "3", None])
    if field.column == "customer_name":
        return rng.choice(NAMES)
    return rng.choice([None, "stranger"]) if rng.random() < 0.1 else _key(rng)


def _fetch(rng: random.Random, rows: int) -> list[tuple]:
    def encode_with_noise(text: str | None) -> bytes | None:
        if text is None:
            return None
        return text.encode() + (
            rng.choice(INVALID_UTF8_BYTES) if rng.random() < 0.08 else b""
        )

    records = []
    for topic in INPUT_TOPICS:
        for key, payload, shard, seq, ts in _log(rng, topic, rows):
            topic_name = topic.name.upper() if rng.random() < 0.05 else topic.name
            headers = rng.choice([None, [], [("retry", b"1"), ("retry", None)]])
            record = (
                topic_name,
                shard,
                seq,
                ts,
                encode_with_noise(key),
                encode_with_noise(payload),
                headers,
            )
            records += [record] * rng.choice([1, 1, 1, 2, 3])
    return records + records[:1] * (len(records) // 2)


def _random_commit(rng: random.Random, rows: int) -> tuple:
    job = rng.choice([ORDER_JOB, LOGIN_JOB, "export"])
    topic = rng.choice([*(topic.name for topic in INPUT_TOPICS), "retired"])
    next_seq = (
        None if rng.random() < 0.15 else _FIRST_SEQ + rng.randrange(rows * 6 // 10)
    )
    return (
        job,
        topic,
        rng.choice([0, 1, 2, 9]),
        next_seq,
        rng.choice(_BASE_TIMESTAMPS[-2:]),
    )
