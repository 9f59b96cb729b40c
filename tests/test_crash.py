"""Crash-release preparation: CSV releases, dictionaries, coded baskets and upserts."""

import os

from basketry.operators import mining, prepare
from basketry.operators.harmonize import align_releases
from basketry.plans import crash
from basketry.sources.release_csv import read_release_tables, release_file_profile

# A made-up stand-in for two yearly releases of two tables.
RELEASES = {
    ("2010", "accident"): "CASENUM,YEAR,WEATHER,LIGHT\n1,2010,rain,01\n2,2010,,01\n3,2010,,\n",
    ("2010", "vehicle"): "CASENUM,VEH_NO,BODY\n1,1,car\n1,2,car\n4,1,truck\n",
    ("2011", "accident"): "CASENUM,LIGHT,WEATHER,YEAR\n5,02,rain,2011\n",
    ("2011", "vehicle"): "CASENUM,VEH_NO,BODY\n5,1,car\n2,1,truck\n",
}


def write_releases(root):
    for (year, table), text in RELEASES.items():
        folder = os.path.join(root, year)
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"{table}.csv"), "w") as fh:
            fh.write(text)


def test_release_csv_to_coded_baskets(spark, scratch):
    write_releases(scratch)
    tables = read_release_tables(spark, scratch, ["accident", "vehicle"], [2010, 2011])
    ignore = {"accident": ["CASENUM", "YEAR", "PSU"], "vehicle": ["CASENUM", "VEH_NO"]}
    assert prepare.unknown_ignored(tables["accident"], ignore["accident"]) == ["PSU"]
    items = prepare.itemize_tables(tables, ignore, key="CASENUM")
    dictionary = prepare.build_dictionary(items.select("item"))
    labels = [r["item"] for r in dictionary.orderBy("item_id").collect()]
    assert labels == ["BODY:car", "BODY:truck", "LIGHT:01", "LIGHT:02", "WEATHER:rain"]
    coded = prepare.encode_baskets(items.select(items.basket_id.cast("long").alias("basket_id"), "item"),
                                   dictionary)
    got = {r["basket_id"]: r["items"] for r in coded.collect()}
    assert got == {1: [0, 2, 4], 2: [1, 2], 4: [1], 5: [0, 3, 4]}
    profile = {(r["table_name"], r["release_year"], r["column_name"]): (r["rows"], r["filled"], r["distinct_values"])
               for r in release_file_profile(spark, scratch, ["accident"], [2010, 2011]).collect()}
    assert profile[("accident", 2010, "WEATHER")] == (3, 1, 1)
    assert profile[("accident", 2010, "LIGHT")] == (3, 2, 1)
    assert profile[("accident", 2011, "LIGHT")] == (1, 1, 1)


def test_line_breaks_in_cells_and_files_without_rows(spark, scratch):
    folder = os.path.join(scratch, "csv")
    # Made-up releases: a note over two lines with a comma and quotes, and a release of a header only.
    for year, text in ((2010, 'case_num,note\n1,"one, ""two""\nthree"\n2,plain\n'), (2011, "case_num,note\n")):
        os.makedirs(os.path.join(folder, str(year)))
        with open(os.path.join(folder, str(year), "accident.csv"), "w") as file:
            file.write(text)
    table = read_release_tables(spark, folder, ["accident"], [2010, 2011, 2012])["accident"]
    assert {r["case_num"]: r["note"] for r in table.collect()} == {"1": 'one, "two"\nthree', "2": "plain"}
    crash.prepare_csv_job(spark, folder, [2010, 2011, 2012], ["accident"], scratch, os.path.join(scratch, "out"))
    manifest = spark.read.parquet(os.path.join(scratch, "out", "manifest"))
    assert {r["release_year"]: r["rows"] for r in manifest.collect()} == {2010: 2, 2011: 0}


def test_the_ignore_list_decides_on_the_release_year(spark):
    table = spark.createDataFrame([(1, 2010, "a")], "case_num long, release_year int, code string")
    items = lambda ignored: {r["item"] for r in prepare.itemize(table, "t", ignored, origin_items=True).collect()}
    assert items([]) == {"code:a", "release_year:2010"} and items(["release_year"]) == {"code:a"}


def test_releases_are_aligned_to_the_newest_coding(spark):
    rows = [(1, 2010, "1", " 7", "1", ""), (2, 2010, "12", "7 ", "01", None), (3, 2011, "1", "x", "1", "a"), (4, 2012, "01", "7", "01", "a "),
            (5, 2012, "99", "7", "02", "a")]
    table = spark.createDataFrame(rows, "case_num long, release_year int, short string, same string, both string, late string")
    got = {r["case_num"]: tuple(r)[2:] for r in align_releases(table).collect()}
    # Column "both" of 2010 has 1 and 01, which are two codes there.
    assert got == {1: ("1", "7", "1", None), 2: ("12", "7", "01", None), 3: ("01", "x", "01", "a"), 4: ("01", "7", "01", "a"), 5: ("99", "7", "02", "a")}


def test_exact_miners_agree_on_crash_labels(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    baskets = crash.label_baskets(spark, tables)
    want = {tuple(r["itemset"]): r["freq"] for r in mining.fp_growth(baskets, min_support=0.5).collect()}
    son = {tuple(r["itemset"]): r["freq"] for r in crash.son(spark, tables).collect()}
    decoded = {tuple(r["itemset"]): r["freq"] for r in crash.decode_itemsets(spark, tables).collect()}
    assert son == want == decoded and len(want) > 10


def test_basket_upsert_is_idempotent(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    for release in (2010, 2011, 2011, 2012, 2013, 2014, 2014):
        stored = crash.basket_upsert_job(spark, tables, scratch, release)
    final = {r["basket_id"]: (r["items"], r["release_list"][0], len(r["release_list"])) for r in stored.collect()}
    want = {r["basket_id"]: (r["items"], r["first_release"], r["releases"])
            for r in crash.basket_upsert(spark, tables).collect()}
    assert final == want
    assembled = {r["basket_id"]: r["items"] for r in crash.assemble_baskets(spark, tables).collect()}
    assert {k: v[0] for k, v in want.items()} == assembled


def test_dictionary_upsert_keeps_ids(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    grown = {r["item"]: (r["item_id"], r["first_release"]) for r in crash.dictionary_upsert(spark, tables).collect()}
    ids = sorted(v[0] for v in grown.values())
    assert ids == list(range(len(ids)))
    start = sorted(k for k, v in grown.items() if v[1] == 2012)
    assert [grown[k][0] for k in start] == list(range(len(start)))


def test_releases_are_added_to_prepared_data(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    crash.prepare_dataset_job(spark, tables, scratch, through=2012)
    for release in (2014, 2013, 2014):  # out of order, and one twice
        coded = crash.incremental_prepare_job(spark, tables, scratch, release)
    got = {r["basket_id"]: r["items"] for r in coded.collect()}
    lookup = {int(line.split("\t")[0]): line.split("\t", 1)[1] for (line,) in
              spark.read.text(os.path.join(scratch, "lookup")).collect() if line[:1].isdigit()}
    want = {r["basket_id"]: r["items"] for r in crash.assemble_baskets(spark, tables).collect()}
    assert {k: sorted(lookup[i] for i in v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}
    manifest = spark.read.parquet(os.path.join(scratch, "manifest"))
    assert [r[0] for r in manifest.select("release").distinct().orderBy("release").collect()] == [2010, 2011, 2012, 2013, 2014]


def test_prepared_then_added_equals_the_incremental_query(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    crash.prepare_dataset_job(spark, tables, scratch, through=2013)
    rows = lambda df: {r["basket_id"]: r["items"] for r in df.collect()}
    assert rows(crash.incremental_prepare_job(spark, tables, scratch, 2014)) == rows(crash.incremental_prepare(spark, tables))
