"""Helpers for building test tables and comparing results. All names, addresses and texts in the tests are synthetic."""

import base64
import email
import email.policy
import random
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from leadloom import schemas
from leadloom import vocabulary as V
from leadloom.runtime import create_local_relation
from leadloom.schemas import SenderProfile
from leadloom.sources.ledger import Ledger
from leadloom.sources.tables import table_path

# Synthetic sender profile.
PROFILE = SenderProfile(
    resume_text="Kim Vale\n- Built {search} tools; 50% faster",
    background_text="Short sentences.",
    revision=2,
    linkedin_url="https://network.example/kim",
    github_url="",
    attachment_name="résumé.pdf",
    attachment=bytes(range(256)),
)


def day(offset, **timedelta_kwargs):
    """Return a datetime at the given offset from Monday, 7 July 2025."""
    return datetime(2025, 7, 7) + timedelta(days=offset, **timedelta_kwargs)


def make_lead(id, name=None, **overrides):
    defaults = dict(
        category=V.OPEN_CATEGORY,
        processing_mode=V.AUTOMATIC,
        status=V.PENDING,
        date_added=day(-30),
    )
    identity = dict(
        id=id,
        company_name=f"Firm{id}" if name is None else name,
        domain=f"site{id}.example",
    )
    return dict.fromkeys(schemas.LEADS.names) | defaults | identity | overrides


def make_request(seq, name, domain, **overrides):
    defaults = dict(category=V.OPEN_CATEGORY, processing_mode=V.AUTOMATIC)
    return dict(seq=seq, company_name=name, raw_domain=domain) | defaults | overrides


def result(query_seq, rank, href, title="", body=None, source_query="q"):
    return dict(
        query_seq=query_seq,
        result_rank=rank,
        href=href,
        title=title,
        body=body,
        source_query=source_query,
    )


def make_fetch(fetch_id, url, body, status_code=200, **overrides):
    return (
        dict(
            fetch_id=fetch_id,
            url=url,
            body=body,
            status_code=status_code,
            fetched_at=day(fetch_id),
        )
        | overrides
    )


def make_event(seq, lead_id, status, ts, notes=None):
    return dict(seq=seq, lead_id=lead_id, status=status, ts=ts, notes=notes)


def make_correction(seq, lead_id, address, ts, source=V.SOURCE_MANUAL):
    return dict(seq=seq, lead_id=lead_id, email=address, ts=ts, source=source)


def make_completion(completion_id, lead_id, text, error=None):
    response = dict(
        text=text, error=error, answered_at=day(completion_id), model_name="m"
    )
    return dict(completion_id=completion_id, lead_id=lead_id) | response


def make_name_clusters(seed, num_clusters, max_words=5):
    """Generate clusters of names that differ by typos, joined or split words, and extra words."""
    rng = random.Random(seed)
    alphabet = "abcdeilnorstuéж🙂"
    common_words = ["software", "ltd", "-", "home", "technologies"]
    names = []
    for _ in range(num_clusters):
        words = [
            "".join(rng.choices(alphabet, k=rng.randint(1, 9)))
            for _ in range(rng.randint(1, max_words))
        ]
        base_name = " ".join(words + rng.sample(common_words, rng.randint(0, 3)))
        for _ in range(6):
            chars = list(base_name)
            for _ in range(rng.randint(0, len(base_name) // 12 + 1)):
                pos = rng.randrange(len(chars) + 1)
                chars[pos : pos + rng.randint(0, 1)] = rng.choices(
                    alphabet + "  ", k=rng.randint(0, 1)
                )
            names.append(
                " ".join(
                    ["".join(chars), *rng.sample(common_words, rng.random() < 0.3)]
                )
            )
    return names + common_words


def make_similar_names(count):
    """Generate names that are mostly near-duplicates of each other."""
    rng = random.Random(count)
    return [f"Acme Software Group {rng.randrange(10_000)}" for _ in range(count)]


def table(spark, schema, records):
    """Create a DataFrame from dicts, filling missing keys with null."""
    return create_local_relation(
        spark, [tuple(map(record.get, schema.names)) for record in records], schema
    )


def append_parquet_file(directory, schema, records):
    """Write a new Parquet file to ``directory`` and return the directory path."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    file = Path(directory) / f"part-{len(list(Path(directory).iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), file)
    return str(directory)


def create_ledger(spark, directory, leads):
    """Create a ledger containing ``leads`` and return its path."""
    Ledger(spark, directory / "ledger").create(
        append_parquet_file(directory / "snapshot", schemas.LEADS, leads)
    )
    return str(directory / "ledger")


def make_sql_runner(data_dir, leads=None):
    """Build a function that runs DuckDB SQL on ``data_dir`` and returns dicts. If given, ``leads`` overrides that table."""
    connection = duckdb.connect()
    for name in schemas.SCHEMAS_BY_TABLE:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    if leads is not None:
        connection.from_arrow(
            pa.Table.from_pylist(leads, to_arrow_schema(schemas.LEADS))
        ).create_view("leads")

    def run_query(statement):
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]

    return run_query


def records(rows):
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else list(rows)


def collect_sorted_tuples(rows, *columns):
    """Collect rows as a sorted list of tuples, optionally selecting only ``columns``."""
    tuples = [
        tuple(record[name] for name in columns or record) for record in records(rows)
    ]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate ``expression`` for each of ``values``, supplied as column ``x``."""
    input_df = create_local_relation(
        spark, list(enumerate(values)), f"n int, x {data_type}"
    )
    return [
        value
        for _, value in sorted(
            collect_sorted_tuples(input_df.select("n", expression.alias("y")))
        )
    ]


def assert_rows_equal(actual, expected):
    """Assert that rows are equal as multisets, checking column order and comparing floats to nine significant digits."""

    def to_multiset(rows):
        return Counter(
            tuple(
                (name, f"{value:.9g}" if isinstance(value, float) else value)
                for name, value in record.items()
            )
            for record in records(rows)
        )

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert not unexpected and not missing, f"unexpected {unexpected}, missing {missing}"


def decode_message(raw):
    return email.message_from_bytes(
        base64.b64decode(raw, b"-_", validate=True), policy=email.policy.default
    )


def read_text_output(directory):
    """Concatenate the text of all committed part files under ``directory``, in path order."""
    files = (
        file
        for file in sorted(Path(directory).rglob("part-*"))
        if not file.parent.name.startswith("_")
    )
    return "".join(file.read_bytes().decode() for file in files)


@contextmanager
def count_jobs(spark):
    """Yield a function that returns the number of Spark jobs run inside the ``with`` block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "counted")
    try:
        yield lambda: len(sc.statusTracker().getJobIdsForGroup(group_id))
    finally:
        sc.setJobGroup("uncounted", "uncounted")


@contextmanager
def settings(spark, **overrides):
    """Temporarily override ``spark.sql`` settings inside a ``with`` block."""
    original_values = {name: spark.conf.get(f"spark.sql.{name}") for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(f"spark.sql.{name}", value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(f"spark.sql.{name}", value)
