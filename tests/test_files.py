"""Round trips through real files: text tables, catalog and rating CSV files, text sinks."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from lantern.operators import movies as mo
from lantern.operators import words as wo
from lantern.sources import files


@pytest.fixture
def folder(scratch, request):
    path = os.path.join(scratch, "files", request.node.name)
    os.makedirs(path)
    return path


def test_catalog_files_keep_line_numbers_and_carriage_returns(spark, folder):
    with open(os.path.join(folder, "a.csv"), "w", newline="") as out:
        out.write('movieId,title,genres\r\n1,"Sea, The (1994)",Drama\r\nmovieId,title,genres\r\n2,Two,X\r\n')
    with open(os.path.join(folder, "b.csv"), "w", newline="") as out:
        out.write("movieId,title,genres\n3,Three,Y\nmovieId,title,genres\n")
    lines = files.read_catalog_files(spark, folder)
    assert lines.count() == 7
    movies = sorted((r.movie_id, r.title) for r in mo.read_movies(lines).collect())
    assert movies == [(1, "Sea, The (1994)"), (2, "Two"), (3, "Three")]


def test_lines_are_numbered_over_the_splits_of_a_large_file(spark, folder):
    wanted = []
    for name, size in (("a.csv", 3000), ("b.csv", 1), ("c.csv", 900)):
        lines = [("" if k % 7 == 0 else f"{k},title {k * 13},x" + "\r" * (k % 3)) for k in range(size)]
        wanted += [(name, k + 1, line) for k, line in enumerate(lines)]
        with open(os.path.join(folder, name), "w", newline="") as out:
            out.write("\n".join(lines) + ("\n" if size == 900 or not lines[-1] else ""))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5k")
    try:
        found = files.read_catalog_files(spark, folder).collect()
        assert spark.read.text(folder).rdd.getNumPartitions() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((os.path.basename(x.file_name), x.line_no, x.line) for x in found) == sorted(wanted)


def test_rating_csv_drops_headers_and_fails_on_bad_numbers(spark, folder):
    with open(os.path.join(folder, "r1.csv"), "w") as out:
        out.write("userId,movieId,rating,timestamp\n1,10,4.5,100\nuserId,movieId,rating,timestamp\n2,10,3.0,200\n")
    got = sorted(tuple(r) for r in files.read_ratings_csv(spark, folder).collect())
    assert got == [(1, 10, 4.5, 100), (2, 10, 3.0, 200)]
    with open(os.path.join(folder, "r2.csv"), "w") as out:
        out.write("3,x,1.0,5\n")
    with pytest.raises(PySparkException):
        files.read_ratings_csv(spark, folder).collect()


def test_lines_table_and_text_sinks_round_trip(spark, folder):
    counts = spark.createDataFrame([("a", 2), ("", 1), ("b c", 3)], "word string, count bigint")
    files.write_lines(wo.count_lines(counts), os.path.join(folder, "counts"))
    back = files.read_counts_tsv(spark, os.path.join(folder, "counts"))
    assert sorted(tuple(r) for r in back.collect()) == [("", "1"), ("a", "2"), ("b c", "3")]
    table = files.register_lines_table(spark, "lines_round_trip", os.path.join(folder, "counts"))
    assert sorted(r.line for r in table.collect()) == ["\t1", "a\t2", "b c\t3"]
    spark.sql("DROP TABLE lines_round_trip")


def test_ordered_lines_land_in_one_file_in_order(spark, folder):
    ranking = spark.createDataFrame([(i, f"line {i}") for i in range(30, 0, -1)], "rank int, line string")
    files.write_ordered_lines(ranking, "rank", os.path.join(folder, "ranking"))
    parts = [p for p in os.listdir(os.path.join(folder, "ranking")) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(folder, "ranking", parts[0])) as f:
        assert f.read().splitlines() == [f"line {i}" for i in range(1, 31)]
