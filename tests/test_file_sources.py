"""Tests for reading source CSV files. All file contents are synthetic, and some are deliberately corrupted."""

import gzip
from decimal import Decimal

from shelfcast.plans.data_quality import validate_shards
from shelfcast.plans.staged import RawFiles
from shelfcast.quality.deliveries import profile_master_files
from shelfcast.sources.master_files import read_master_file
from shelfcast.sources.transaction_files import (
    read_numbered_lines,
    read_transaction_files,
)
from tests.comparison import row_multiset
from tests.samples import MALFORMED_LINES


def test_parses_every_non_blank_line_into_typed_row(spark, tmp_path):
    (tmp_path / "transactions_1.csv").write_text(
        "\n".join(line or "" for line in MALFORMED_LINES)
    )

    df = read_transaction_files(spark, tmp_path).drop("shard_name")

    assert row_multiset(df) == {
        ("1", "0", "1", None, None, "10"): 2,
        ("2", "1", "K-1", "0", 0.5, "10"): 1,
        ("3", "1", "2", "1", None, "10"): 1,
        ("4", "1", "a,b", None, 0.2, "07"): 1,
        ("5", " 1", "2", "None", None, "10 "): 1,
        ("6", "1", "2", "NaN", None, "10"): 1,
        ("7", "1", "2", "1", 1.5, "10"): 1,
        ("8", "1", "2", "1", -0.1, "10"): 1,
        ("9", "1", "2", "1", None, "10"): 1,
        ("10", None, "2", None, None, "10"): 1,
        ("11", "1", None, None, None, "10"): 1,
        ("12", "1", "2", None, None, None): 1,
        ("13", "1", "2", None, None, "10"): 1,
        ("customer_id", "week_index", "sku", "promo_cat", None, "store_id"): 1,
        (None, None, None, None, None, None): 1,
        ("14", "1", "2", None, None, "10"): 1,
    }


def test_reads_only_matching_files_and_preserves_file_names(spark, tmp_path):
    matching_files = ["transactions_1.csv", "transactions_a b+é%41[1].csv"]
    (tmp_path / "archive").mkdir()
    ignored_files = [
        "TRANSACTIONS_2.CSV",
        "transactions_3.csv.tmp",
        "archive/transactions_4.csv",
    ]
    for name in matching_files + ignored_files:
        (tmp_path / name).write_text("1,0,1,nan,nan,10\r\n")

    df = read_transaction_files(spark, tmp_path)

    assert row_multiset(df, "shard_name", "store_id") == {
        (name, "10"): 1 for name in matching_files
    }
    assert read_transaction_files(spark, tmp_path, recursive=True).count() == 3


def test_reads_gzip_file_with_custom_null_marker(spark, tmp_path):
    (tmp_path / "day.csv.gz").write_bytes(gzip.compress(b"NA,0,1,nan,nan,10\n"))
    df = read_transaction_files(spark, tmp_path, "*.csv.gz", missing_text="NA")
    assert row_multiset(df, "customer_id", "promo_cat", "discount") == {
        (None, "nan", None): 1
    }


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [f"line {n}" if n % 9 else "" for n in range(2000)],
        "short.tmp": ["x"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")

    assert row_multiset(read_numbered_lines(session, tmp_path)) == {
        (name, line_no, line): 1
        for name in files
        for line_no, line in enumerate(files[name], 1)
    }


def test_empty_directory_returns_empty_dataframe(spark, tmp_path):
    assert read_transaction_files(spark, tmp_path).count() == 0


def test_repeated_header_does_not_affect_rows_or_schema(spark, tmp_path):
    csv_text = (
        'store_id,address,price,size\n07," 1 Quay, ""Rear"" Gate\nZé ",1.50,\n8,,2,\n'
    )
    (tmp_path / "stores.csv").write_text(csv_text * 2, encoding="utf-8")

    stores_df = read_master_file(spark, tmp_path / "stores.csv")

    assert [dtype for _, dtype in stores_df.dtypes] == [
        "bigint",
        "string",
        "double",
        "string",
    ]
    assert row_multiset(stores_df) == {
        (7, ' 1 Quay, "Rear" Gate\nZé ', 1.5, None): 2,
        (8, None, 2.0, None): 2,
    }


def test_master_file_is_split_only_when_configured_as_splittable(spark, tmp_path):
    (tmp_path / "stores.csv").write_text(
        "store_id\n" + "".join(f"{n}\n" for n in range(3000))
    )
    (tmp_path / "products.csv").write_text("prod_id\n" + '"two\nlines"\n' * 3000)
    paths = (tmp_path / f"{name}.csv" for name in ("calendar", "stores", "products"))
    files = RawFiles(tmp_path, *paths, splittable=["stores"])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")

    stores_df = files.read(session, "stores")

    assert (
        len(row_multiset(stores_df)) == 3000
        and len(row_multiset(stores_df.selectExpr("spark_partition_id()"))) > 3
    )
    assert row_multiset(files.read(session, "products")) == {("two\nlines",): 3000}


def test_explicit_types_keep_ids_as_strings(spark, tmp_path):
    (tmp_path / "stores.csv").write_text("store_id,store_region\n07,1\n7,north\n")
    stores_df = read_master_file(
        spark, tmp_path / "stores.csv", {"store_region": "bigint"}
    )
    assert row_multiset(stores_df) == {("07", 1): 1, ("7", None): 1}


def test_long_card_numbers_keep_full_precision(spark, tmp_path):
    long_id, oversized_id = "9" * 25, "9" * 45
    (tmp_path / "cards.csv").write_text(
        f"a,b.c\n{long_id},{oversized_id}\n1,+0{oversized_id}\n01,-00\n"
    )

    cards_df = read_master_file(spark, tmp_path / "cards.csv")
    profile_df = profile_master_files(spark, {"cards": tmp_path / "cards.csv"})

    assert row_multiset(cards_df) == {
        (Decimal(long_id), oversized_id): 1,
        (1, oversized_id): 1,
        (1, "0"): 1,
    }
    assert set(row_multiset(profile_df)) == {
        ("cards", name, "integer", 3, 0, 2) for name in ("a", "b.c")
    }


def test_header_only_file_is_profiled_as_empty_text_columns(spark, tmp_path):
    (tmp_path / "none.csv").write_text("a,b\n")
    profile_df = profile_master_files(spark, {"none": tmp_path / "none.csv"})
    assert set(row_multiset(profile_df)) == {
        ("none", "a", "text", 0, 0, 0),
        ("none", "b", "text", 0, 0, 0),
    }


def test_validation_writes_each_line_to_either_valid_or_quarantine(
    spark, messy_dir, tmp_path
):
    validate_shards(spark, messy_dir, tmp_path)
    shard_filter = "shard_name = 'transactions_1.csv'"
    valid_df = spark.read.parquet(str(tmp_path / "valid")).filter(shard_filter)
    quarantined_rows = (
        spark.read.parquet(str(tmp_path / "quarantine")).filter(shard_filter).collect()
    )

    assert sorted(row_multiset(valid_df, "line_no", "discount")) == [
        (1, None),
        (2, None),
        (3, 0.5),
        (5, 0.2),
    ]
    assert {row.line_no: row.line_text for row in quarantined_rows} == {
        line_no: line
        for line_no, line in enumerate(MALFORMED_LINES, 1)
        if line_no not in (1, 2, 3, 5)
    }
