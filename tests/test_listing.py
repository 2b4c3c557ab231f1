"""Tests for listing file ingestion: headers, quoting, line numbers and the resulting tables."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit

from peerscreen.functions.text import to_provider_ticker
from peerscreen.operators import editions, listing
from peerscreen.plans.listing_loads import (
    ListingArchive,
    ListingHistory,
    read_companies,
)
from peerscreen.queries.listings_sql import (
    LISTING_HISTORY,
    LISTING_INGEST,
    LISTING_REJECTS,
)
from peerscreen.queries.market import MarketDataset
from peerscreen.sources.listing_files import read_listing_files
from tests import awkward
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    listing_files,
    settings,
    count_shuffled_rows,
    collect_sorted_tuples,
    write_file,
)

HEADER = "Company name,ASX code,GICS industry group"
LISTING_COLUMNS = ("company_name", "asx_code", "industry", "ticker")


def test_tickers_are_trimmed_and_suffixed_once(spark):
    tickers = {
        "\tab\xa0": "ab.AX",
        "X.NZ": "X.NZ",
        " a b ": "a b.AX",
        "": ".AX",
        "\u3000": ".AX",
        None: None,
    }
    codes = spark.createDataFrame([(code,) for code in tickers], "code string")
    normalized = to_provider_ticker(col("code"))
    actual = codes.select(
        "code", normalized.alias("once"), to_provider_ticker(normalized).alias("twice")
    )
    assert_rows_equal(
        actual, [(code, ticker, ticker) for code, ticker in tickers.items()]
    )


def test_normalize_listing_maps_headers_and_fills_missing_columns(spark):
    df = spark.createDataFrame([(1, "AAA", "x")], ["row_ord", "ASX code", "Other"])
    assert_rows_equal(
        listing.normalize_listing(df, suffix=".NZ"),
        [(1, None, "AAA", "Unknown", "AAA.NZ")],
    )
    with pytest.raises(listing.ListingError, match="ASX code"):
        listing.normalize_listing(df.drop("ASX code"))


@pytest.mark.parametrize(
    "text",
    [
        f'{HEADER}\n"A, ""B"" \\",  AB ,N/A\nC,CD\n',
        f'Issued today\r\n\r\n{HEADER}\r\n"A, ""B"" \\",  AB ,\r\n \t\r\nC,CD,null',
        '\ufeff"Company name","GICS industry group",Date,"ASX code"\n"A, ""B"" \\","NA",1,"  AB "\n\nC,"",2,CD\n',
    ],
)
def test_preamble_line_endings_and_column_order_do_not_affect_parsed_values(
    spark, tmp_path, text
):
    companies = read_companies(spark, write_file(tmp_path / "list.txt", text))
    assert collect_sorted_tuples(companies, *LISTING_COLUMNS) == [
        ('A, "B" \\', "  AB ", None, "AB.AX"),
        ("C", "CD", None, "CD.AX"),
    ]


@pytest.mark.parametrize(
    "text", ["", "company name,ASX code\nA,B\n", "Company name,Code\nA,B\n"]
)
def test_listing_without_valid_file_raises(spark, tmp_path, text):
    with pytest.raises(listing.ListingError):
        read_companies(spark, write_file(tmp_path / "list.csv", text))


def test_invalid_utf8_bytes_are_replaced(spark, tmp_path):
    # Synthetic input: a company name in the wrong encoding.
    (tmp_path / "list.csv").write_bytes(b"Company name,ASX code\nCAF\xc9 LTD,CAF\n")
    assert collect_sorted_tuples(
        read_companies(spark, str(tmp_path)), *LISTING_COLUMNS
    ) == [("CAF\ufffd LTD", "CAF", "Unknown", "CAF.AX")]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    root = tmp_path / "a b+c%d"
    today = date(2025, 5, 5)
    files = {
        "2025-01-31/big.csv": (date(2025, 1, 31), "big.csv", 3000),
        "edition=2025-02-28/big.csv": (date(2025, 2, 28), "big.csv", 900),
        "é x+y.CSV": (today, "é x+y.CSV", 1),
        "extra/big.csv": (today, "extra/big.csv", 40),
    }
    for path, (_, _, n) in files.items():
        write_file(root / path, "".join(f"line {i}\n" for i in range(1, n + 1)))
    write_file(root / "notes.md", "not a listing")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines = read_listing_files(spark, str(root), today)
    assert lines.rdd.getNumPartitions() > 10
    assert_rows_equal(
        lines,
        [
            (day, name, i, f"line {i}")
            for day, name, n in files.values()
            for i in range(1, n + 1)
        ],
    )


def test_directory_load_matches_reference_sql(spark, tmp_path, awkward_dir):
    for name, text in listing_files(awkward_dir).items():
        write_file(tmp_path / "landing" / name, text)
    archive = ListingArchive(spark, str(tmp_path / "archive"))
    assert archive.load(str(tmp_path / "landing")) == awkward.EDITION_DATES
    assert_matches_sql(archive.companies.read(), LISTING_INGEST, awkward_dir)
    rejects_sql = f"SELECT * EXCLUDE (line_text) FROM ({LISTING_REJECTS})"
    assert_matches_sql(
        archive.quarantine.read().drop("line_text"), rejects_sql, awkward_dir
    )


def test_reloading_edition_overwrites_it_and_clears_its_quarantine(spark, tmp_path):
    write_file(tmp_path / "first/2025-01-31/a.csv", f"{HEADER}\nOld,JAN,Ore\n")
    write_file(
        tmp_path / "first/2025-02-28/a.csv", f'{HEADER}\nOld,FEB,Ore\n"cut off\n'
    )
    write_file(tmp_path / "second/2025-02-28/b.csv", f"{HEADER}\nNew,FEB,Ore\n")
    archive = ListingArchive(spark, str(tmp_path / "archive"))
    archive.load(str(tmp_path / "first"))
    assert collect_sorted_tuples(
        archive.quarantine.read(), "line_no", "reason", "line_text"
    ) == [(3, "bad_quoting", '"cut off')]
    archive.load(str(tmp_path / "second/2025-02-28"))
    assert collect_sorted_tuples(
        archive.companies.read(), "company_name", "ticker"
    ) == [("New", "FEB.AX"), ("Old", "JAN.AX")]
    assert archive.quarantine.read().isEmpty()


@pytest.mark.parametrize("hot", [[], ["BACK"], ["BACK", "FIRST", "BLANK", "LATE"]])
def test_change_detection_handles_gaps_nulls_and_duplicates_regardless_of_hot_keys(
    spark, monkeypatch, hot
):
    monkeypatch.setattr(
        "peerscreen.scaling.joins._may_be_hot", lambda df, keys: col("ticker").isin(hot)
    )
    jan, feb, mar, apr, may = (date(2025, month, 1) for month in range(1, 6))
    # Synthetic rows. March has only a null ticker, so it does not count as an edition.
    records = [
        *[(day, "a", 1, "Back", None, "Ore", "BACK") for day in (None, jan, jan, apr)],
        (jan, "b", 1, "Ignored", None, "Gas", "FIRST"),
        (jan, "a", 9, "Ignored", None, "Gas", "FIRST"),
        (jan, "a", 2, "One", None, "Ore", "FIRST"),
        (feb, "a", 2, "Two", None, "Ore", "FIRST"),
        (apr, "a", 2, "Two", None, None, "FIRST"),
        (may, None, None, None, None, "Gas", "FIRST"),
        *[(day, "a", 3, None, None, None, "BLANK") for day in (None, feb, apr)],
        (mar, "a", 4, "No code", None, "Ore", None),
        (may, "a", 5, "Late", None, "Ore", "LATE"),
    ]
    expected = [
        (feb, "BACK", "delisted", "Back", None, "Ore", None),
        (apr, "BACK", "listed", None, "Back", None, "Ore"),
        (may, "BACK", "delisted", "Back", None, "Ore", None),
        (feb, "FIRST", "renamed", "One", "Two", "Ore", "Ore"),
        (apr, "FIRST", "reclassified", "Two", "Two", "Ore", None),
        (may, "FIRST", "renamed_reclassified", "Two", None, None, "Gas"),
        (feb, "BLANK", "listed", None, None, None, None),
        (may, "BLANK", "delisted", None, None, None, None),
        (may, "LATE", "listed", None, "Late", None, "Ore"),
    ]
    companies = spark.createDataFrame(records, listing.COMPANY_SCHEMA)
    assert_rows_equal(editions.detect_listing_changes(companies), expected)
    assert editions.detect_listing_changes(
        companies.filter(col("edition") == jan)
    ).isEmpty()


def test_change_detection_shuffles_rows_once_and_preaggregates_hot_keys(spark):
    companies = spark.range(40_000).selectExpr(
        "make_date(2025, 1 + id % 2, 1) AS edition",
        "'a' AS file_name",
        "id AS line_no",
        "if(id = 3, 'New', 'Old') AS company_name",
        "'Ore' AS industry",
        "if(id < 30000, string(id div 2), 'HOT') AS ticker",
    )
    assert_rows_equal(
        editions.detect_listing_changes(companies),
        [(date(2025, 2, 1), "1", "renamed", "Old", "New", "Ore", "Ore")],
    )
    assert (
        30_000
        <= count_shuffled_rows(lambda: editions.detect_listing_changes(companies))
        < 32_000
    )


def test_incremental_history_merge_matches_full_rebuild(spark, tmp_path, awkward_dir):
    roster, all_editions = editions.materialize_with_editions(
        editions.build_roster(
            MarketDataset(spark, awkward_dir).past_listings().companies()
        )
    )
    history = ListingHistory(spark, str(tmp_path))
    for day in all_editions.days:
        assert history.merge(roster, up_to=day) == [day]
    assert history.merge(roster) == []
    assert_matches_sql(history.read(), LISTING_HISTORY, awkward_dir)
    assert_matches_sql(
        editions.history(roster, all_editions), LISTING_HISTORY, awkward_dir
    )
    assert_matches_sql(
        editions.merge_edition(history.read(), roster, all_editions.days[-1]),
        LISTING_HISTORY,
        awkward_dir,
    )


def test_history_with_late_corrected_and_withdrawn_editions_matches_full_rebuild(
    spark, tmp_path, awkward_dir
):
    roster, all_editions = editions.materialize_with_editions(
        editions.build_roster(
            MarketDataset(spark, awkward_dir).past_listings().companies()
        )
    )
    history = ListingHistory(spark, str(tmp_path))
    first = all_editions.days[0]
    second = all_editions.days[1]
    bad_roster = (
        roster.filter(col("edition") == second)
        .filter("hash(ticker) % 3 != 0")
        .withColumn("industry", lit("?"))
    )
    withdrawn_day = first + timedelta(1)
    assert history.merge(
        bad_roster.unionByName(bad_roster.withColumn("edition", lit(withdrawn_day)))
    ) == [withdrawn_day, second]
    for day in [*all_editions.days[:1:-1], first, second]:
        assert history.merge(roster.filter(col("edition") == day)) == [day]
    assert history.merge(roster, loaded=[withdrawn_day, *all_editions.days]) == [
        withdrawn_day
    ]
    assert_matches_sql(history.read(), LISTING_HISTORY, awkward_dir)


def test_read_companies_opens_only_latest_edition_files(spark, tmp_path):
    write_file(tmp_path / "2025-02-28/a.csv", f"{HEADER}\nNew,FEB,Ore\n")
    write_file(tmp_path / "2025-01-31/a.csv", f"{HEADER}\nOld,JAN,Ore\n")
    # Write an invalid checksum so that any read of the older file fails.
    (tmp_path / "2025-01-31/.a.csv.crc").write_bytes(
        b"crc\0" + (512).to_bytes(4) + bytes(4)
    )
    assert collect_sorted_tuples(read_companies(spark, str(tmp_path)), "ticker") == [
        ("FEB.AX",)
    ]
    with pytest.raises(Exception, match="Checksum"):
        read_listing_files(spark, str(tmp_path))
