"""Catalog jobs against DuckDB SQL, plus cleaning properties."""

from __future__ import annotations

import os

import pytest
from oracle import assert_same

from ledgerline.plans import catalog

NAMES = [
    "catalog_clean_export", "catalog_high_discount", "catalog_high_rating", "catalog_drop_duplicates",
    "catalog_shape", "catalog_fill_missing", "catalog_drop_column", "catalog_price_columns",
    "catalog_total_amount", "catalog_schema_profile", "catalog_null_profile", "catalog_csv_roundtrip",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    query = getattr(catalog, name)
    assert_same(query(spark, data_dir), data_dir, getattr(catalog, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["catalog_head", "catalog_tail"])
def test_head_and_tail_follow_stored_order(spark, sf001, name):
    query = getattr(catalog, name)
    assert_same(query(spark, sf001), sf001, getattr(catalog, name.upper() + "_SQL"), ordered=True)


def test_cleaning_is_idempotent(spark, odd_dir):
    from ledgerline.operators.clean import deduplicate, with_total_amount

    once = catalog.clean_catalog(catalog._catalog(spark, odd_dir))
    again = with_total_amount(deduplicate(catalog.filled(once.drop("total_amount").withColumn("videos", once["title"]))), "final_price")
    assert once.count() == again.count()
    assert once.exceptAll(again).count() == 0


def test_drop_unknown_column_is_an_error(spark, odd_dir):
    from ledgerline.operators.clean import drop_columns

    with pytest.raises(ValueError):
        drop_columns(catalog._catalog(spark, odd_dir), ["no_such_column"])


def test_total_amount_refuses_text_price(spark):
    from ledgerline.operators.clean import with_total_amount

    df = spark.createDataFrame([("12.50",)], "final_price string")
    with pytest.raises(TypeError):
        with_total_amount(df, "final_price")


def test_csv_keeps_tricky_text(spark, tmp_path):
    from ledgerline.sources.csv import read_csv, write_csv

    # Made-up rows with awkward text: comma, doubled quote, newline, spaces, accents, tokens.
    rows = [
        (1, 'a, "quoted" title', "  padded  ", 1.5),
        (2, "line one\nline two", "Ünïcødé", None),
        (3, "N/A", "", float("nan")),
        (4, None, "plain", 0.1),
    ]
    df = spark.createDataFrame(rows, "id long, t string, u string, x double")
    path = str(tmp_path / "tricky")
    write_csv(df, path)
    back = {r.id: r for r in read_csv(spark, path).collect()}
    assert back[1].t == 'a, "quoted" title' and back[1].u == "  padded  " and back[1].x == 1.5
    assert back[2].t == "line one\nline two" and back[2].u == "Ünïcødé" and back[2].x is None
    assert back[3].t is None and back[3].u is None and back[3].x is None
    assert back[4].t is None and back[4].x == 0.1
    assert dict(read_csv(spark, path).dtypes) == {"id": "bigint", "t": "string", "u": "string", "x": "double"}


def test_deduplicate_keeps_first_position(spark):
    from ledgerline.operators.clean import deduplicate

    # Made-up rows: two copies of one row at positions 3 and 1, one other row.
    df = spark.createDataFrame([("a", 1.0, 3), ("a", 1.0, 1), ("b", None, 2)], "t string, x double, pos long")
    got = sorted((r.t, r.pos) for r in deduplicate(df, "pos").collect())
    assert got == [("a", 1), ("b", 2)]
    assert deduplicate(df, "pos").columns == ["t", "x", "pos"]
