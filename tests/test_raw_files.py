"""Test raw file parsing against a character-by-character reference parser. Malformed inputs are synthetic."""

import json
import shutil
from datetime import datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col, transform, when

import tillhouse
from tests.odd_shop import generate_edge_case_tables
from tests.support import (
    to_multiset,
    write_raw_files,
    create_df,
    collect_rows,
    settings,
    write_tables,
)
from tillhouse import plans
from tillhouse.functions.delimited import (
    has_unclosed_quote,
    split_fields,
    split_records,
)
from tillhouse.schema import CUSTOMER
from tillhouse.sources import landing
from tillhouse.sources.cleaned import read_cleaned
from tillhouse.sources.raw_folder import UnknownFeedError, read_raw_folder
from tillhouse.sources.schema_files import SchemaFileError


def reference_parse(content):
    """Parse CSV content into a list of fields per record, with None for a record that has an unclosed quote."""
    records, fields, state, position, is_blank = [], [""], "start", 0, True
    while position < len(content):
        char = content[position]
        pair = content[position : position + 2]
        position += 1
        if state != "quoted" and (char == "\n" or pair == "\r\n"):
            records += [] if is_blank else [fields]
            fields, state, is_blank = [""], "start", True
            continue
        is_blank = False
        if (char == "\\" and len(pair) == 2) or (state == "quoted" and pair == '""'):
            fields[-1] += pair[1]
            position += 1
        elif char == '"' and state != "plain":
            state = "quoted" if state == "start" else "plain"
        elif char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
            continue
        else:
            fields[-1] += char
        state = "plain" if state == "start" else state
    records += [] if is_blank else [None if state == "quoted" else fields]
    return [
        fields and [value.replace("\n", " ") or None for value in fields]
        for fields in records
    ]


def generate_random_contents(count, length_limit):
    rng = Random(7)
    return [
        "".join(rng.choices('ab,,""\\\n\n\r ', k=rng.randrange(length_limit)))
        for _ in range(count)
    ]


def decoded(record):
    return when(~has_unclosed_quote(record), split_fields(record))


def test_parser_matches_reference_on_random_quotes_escapes_and_line_endings(spark):
    files_df = create_df(
        spark,
        [(content,) for content in generate_random_contents(20_000, 24)],
        "content string",
    )
    for content, records in collect_rows(
        files_df.select("content", transform(split_records(col("content")), decoded))
    ):
        assert records == reference_parse(content), repr(content)


def test_long_field_is_not_truncated(spark):
    content = '1,"' + 'ab""\\",\n' * 50_000 + '",' + "x\\," * 50_000
    files_df = create_df(spark, [(content,)], "content string")
    assert files_df.select(transform(split_records(col("content")), decoded)).first()[
        0
    ] == reference_parse(content)


@pytest.mark.parametrize(
    ("lines_per_chunk", "bytes_per_task"),
    [(1, "1m"), (3, "1m"), (1000, "1m"), (1000, "40")],
)
def test_read_raw_folder_is_independent_of_split_boundaries(
    spark, scratch, tmp_path, lines_per_chunk, bytes_per_task
):
    contents = [
        f"file {file_no}\n{content}\n"
        for file_no, content in enumerate(generate_random_contents(120, 60))
    ]
    (tmp_path / "order").mkdir()
    for file_no, content in enumerate(contents):
        (tmp_path / "order" / f"{file_no}.csv").write_bytes(content.encode())
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": bytes_per_task,
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        records_df = read_raw_folder(str(tmp_path), scratch, lines_per_chunk)
    records_by_file = {}
    for file_id, record_no, fields in collect_rows(
        records_df.select("file_id", "record_no", decoded(col("record")))
    ):
        assert (
            records_by_file.setdefault(file_id, {}).setdefault(record_no, fields)
            is fields
        )
    records_by_header = {records[0][0]: records for records in records_by_file.values()}
    for file_no, content in enumerate(contents):
        assert records_by_header[f"file {file_no}"] == dict(
            enumerate(reference_parse(content))
        ), repr(content)


def test_content_after_unclosed_quote_is_split_into_fragments(spark, scratch, tmp_path):
    records_df = read_raw_folder(
        write_raw_files(tmp_path, order='A\nB,"open' + "\nline" * 70),
        scratch,
        lines_per_chunk=1,
    )
    fragments = ['B,"open\n' + "line\n" * 31, '"' + "line\n" * 32, '"' + "line\n" * 7]
    assert to_multiset(records_df.select("record_no", "record")) == to_multiset(
        enumerate(["header", "A", *fragments])
    )


def test_raw_folder_and_landing_table_produce_same_cleaned_output(spark, tmp_path, odd):
    for file_id, feed, _, content in generate_edge_case_tables()["landing_files"]:
        if feed != "unknown":
            path = tmp_path / (
                f"{feed}/{file_id}.csv"
                if file_id % 2
                else f"{file_id}/{feed.title()}.csv"
            )
            path.parent.mkdir(exist_ok=True)
            path.write_bytes(content.encode())
    assert to_multiset(
        plans.clean_raw_files(spark, odd, raw_folder=str(tmp_path))
    ) == to_multiset(plans.clean_raw_files(spark, odd))


def test_loads_files_recursively_and_raises_on_unknown_feed(
    spark, tmp_path, target, warehouse
):
    raw_dir = tmp_path / "order" / "new exports"
    write_raw_files(raw_dir / "customer", x="1")
    write_raw_files(raw_dir / "customer" / "2024-07-01", a="2")
    write_raw_files(
        raw_dir / "2024", customer_20240701="3", Customers="4", order_items="SO1,P1"
    )
    staged_df = plans.load_staging_customers(spark, target, target, str(raw_dir))
    assert to_multiset(staged_df.select("customer_id")) == to_multiset("1234")
    assert plans.load_staging_orders(spark, target, target, str(raw_dir)).isEmpty()

    with pytest.raises(UnknownFeedError, match="customer_notes.csv"):
        plans.load_staging_customers(
            spark, target, target, write_raw_files(raw_dir, customer_notes="5")
        )
    assert to_multiset(warehouse.read("stg_customer_data")) == to_multiset(staged_df)


def test_schema_file_adds_column_to_feed(spark, tmp_path, target, warehouse):
    schema_dir = shutil.copytree(
        Path(tillhouse.__file__).with_name("feeds"), tmp_path / "schemas"
    )
    schema_fields = json.loads((schema_dir / "inventory.json").read_text())
    (schema_dir / "inventory.json").write_text(
        json.dumps([*schema_fields, {"name": "kg", "type": "double", "optional": True}])
    )
    feed_dir = tmp_path / "raw" / "inventory"
    feed_dir.mkdir(parents=True)
    (feed_dir / "old.csv").write_text("a,b,c,d\nS1,P1,1,L1\nS2,P2,2,L2,web\n")
    (feed_dir / "new.csv").write_text(
        "a,b,c,d,channel\nS3,P3,3,L3,web\nS4,P4,4,L4,web,9\n"
    )
    (feed_dir / "newer.csv").write_text(
        "a,b,c,d,channel,kg\nS5,P5,3.0,L5,app,0.5\nS6,P6,6,L6,app,heavy\n"
    )

    def ingest():
        return plans.ingest_feeds_by_schema_files(
            spark, target, target, str(feed_dir.parent), str(schema_dir)
        )

    ingest()
    profile_df = (
        ingest()
        .filter("feed = 'inventory' AND column_no IN (3, 5, 6)")
        .drop("feed", "cleaned_path")
    )
    expected_profile = [
        ("inventory_quantity", 3, "bigint", 3, 3, 3, 2),
        ("channel", 5, "string", 3, 3, 2, 2),
    ]
    assert to_multiset(profile_df) == to_multiset(
        [*expected_profile, ("kg", 6, "double", 3, 3, 1, 1)]
    )
    expected_staged = [
        ("S1", "P1", 1, "L1", None, None),
        ("S3", "P3", 3, "L3", "web", None),
        ("S5", "P5", 3, "L5", "app", 0.5),
    ]
    assert to_multiset(
        warehouse.read("stg_inventory_data").drop("dw_created_date")
    ) == to_multiset(expected_staged)
    assert warehouse.read("rejected_records").count() == 3
    cleaned_df = spark.read.csv(
        f"{target}/processed_Inventory.csv", sep="|", header=True
    )
    assert (cleaned_df.columns[-3:], cleaned_df.count()) == (
        ["channel", "kg", "dw_created_date"],
        4,
    )
    assert to_multiset(
        plans.inventory_fact_upsert(spark, target, target)
    ) == to_multiset(row[:4] for row in expected_staged)

    paths_before = warehouse.paths("stg_inventory_data")
    (schema_dir / "inventory.json").write_text("[{")
    for invalid_schema_dir in (schema_dir, tmp_path):
        with pytest.raises(SchemaFileError):
            plans.ingest_feeds_by_schema_files(
                spark, target, target, str(feed_dir.parent), str(invalid_schema_dir)
            )
    assert warehouse.paths("stg_inventory_data") == paths_before


def write_landing_file(folder, feed, content):
    return write_tables(
        folder, {"landing_files": [(7, feed, datetime(2024, 7, 1), content)]}
    )


def test_cleaned_files_include_header_and_round_trip(
    spark, tmp_path, target, warehouse
):
    source = write_landing_file(
        tmp_path,
        "customer",
        'header\n007," a|b ""c"" ","back\\\\slash\r\nnext",NA\n,,,\n',
    )
    plans.clean_raw_files(spark, source, target)
    load_time = "2024-07-01 06:00:00"
    assert to_multiset(read_cleaned(warehouse, CUSTOMER)) == to_multiset(
        [
            ("007", ' a|b "c" ', "back\\slash\r next", None, load_time),
            (None, None, None, None, load_time),
        ]
    )
    (cleaned_dir,) = warehouse.paths("cleaned_customer")
    headers = {
        file.read_text().split("\n")[0] for file in Path(cleaned_dir).glob("*.csv")
    }
    assert headers == {
        '"customer_id"|"customer_name"|"customer_email"|"customer_phone"|"dw_created_date"'
    }


def test_cleaned_files_preserve_special_characters(spark, tmp_path):
    code_points = [*range(0x100), 0x2028, 0xFEFF, 0xFFFF, 0x1F600]
    values = [
        text
        for char in map(chr, code_points)
        for text in (char, f"{char}x{char}{char}")
    ]
    escaped = ["".join(f"\\{char}" for char in value) for value in values]
    source = write_landing_file(
        tmp_path,
        "customer",
        "\n".join(["header", *[f'{text},"{text}",,{text}' for text in escaped]]),
    )
    expected = [
        (value, value, None, value)
        for value in (value.replace("\n", " ") for value in values)
    ]
    assert to_multiset(
        plans.load_staging_customers(spark, source).drop("dw_created_date")
    ) == to_multiset(expected)


def test_load_overwrites_staging_and_quarantines_malformed_records(
    spark, tmp_path, target, warehouse
):
    plans.load_staging_inventory(
        spark,
        write_landing_file(tmp_path / "old", "inventory", "header\nS0,P0,9,L0"),
        target,
    )
    source = write_landing_file(
        tmp_path / "new",
        "inventory",
        'header\nS1,P1,3.0\nS2,P2,3.5,L2\nS3,P3,1,L3,more\nS4,"P4\n',
    )
    for _ in range(2):
        staged_df = plans.load_staging_inventory(
            spark, source, target, run_time=datetime(2024, 7, 2)
        )
        assert collect_rows(staged_df) == [("S1", "P1", 3, None, datetime(2024, 7, 2))]
        assert to_multiset(
            warehouse.read("rejected_records").select(
                "file_id", "record_no", "record", "reason"
            )
        ) == to_multiset(
            [
                (7, 2, "S2,P2,3.5,L2", landing.UNPARSEABLE_NUMBER),
                (7, 3, "S3,P3,1,L3,more", landing.TOO_MANY_FIELDS),
                (7, 4, 'S4,"P4\n', landing.UNCLOSED_QUOTE),
            ]
        )
