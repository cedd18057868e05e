"""Large CSV files read by many tasks give the same rows as when one task reads them."""

import random
import tempfile

import pytest

from tabflow.sources.csv import CSV_OPTIONS, read_csv_text
from tabflow.sources.records import file_lines, quote_survey


def write_csv_file(folder, name, rows, end="\n"):
    quoted = lambda v: '"' + v.replace('"', '""') + '"' if any(c in v for c in ',"\n\r') or v == "" else v
    with open(f"{folder}/{name}.csv", "w", newline="") as f:
        f.write(end.join(",".join(map(quoted, row)) for row in [("id", "a b", "c`d"), *rows]) + end)


def made_up_rows(seed, n, breaks):
    """Fields of random pieces that are hard to split."""
    rng = random.Random(seed)
    pieces = ["x", "é", " ", ",", '"', '""', "\n", "\r\n", "\n\n", '",\n"'][:None if breaks else 6] + ["long" * 30]
    return [(f"{seed}-{i}", *("".join(rng.choices(pieces, k=rng.randrange(5))) for _ in range(2))) for i in range(n)]


@pytest.fixture
def small_ranges(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("breaks,end", [(True, "\n"), (True, "\r\n"), (False, "\n"), (False, "\r\n")])
def test_ranges_give_the_rows_of_whole_files(spark, small_ranges, breaks, end):
    folder = tempfile.mkdtemp(prefix="tabflow-test-")
    rows = [made_up_rows(seed, 300, breaks) for seed in (1, 2)]
    if breaks:  # a field over several ranges
        rows[0][100] = ("wide", "\n".join(["line, with \"quotes\""] * 200), "end")
    for i, part in enumerate(rows):
        write_csv_file(folder, f"part{i}", part, end)
    found = read_csv_text(spark, folder)
    assert found.columns == ["id", "a b", "c`d"]
    assert found.rdd.getNumPartitions() > 20
    none = lambda row: tuple(v or "" for v in row)
    assert sorted(map(none, found.collect())) == sorted(rows[0] + rows[1])
    if breaks:
        assert quote_survey(file_lines(spark, folder)).where("inside").count() > 3


@pytest.mark.parametrize("value", ['5" pipe', '5"'])
def test_quotes_within_plain_fields_are_text(spark, small_ranges, value):
    path = tempfile.mkdtemp(prefix="tabflow-test-") + "/odd.csv"
    with open(path, "w") as f:
        f.write("a,b\n" + "".join(f"{i},{value if i == 90 else 'text'}\n" for i in range(300)))
    whole = spark.read.options(**CSV_OPTIONS).csv(path)
    assert sorted(read_csv_text(spark, path).collect()) == sorted(whole.collect())
    assert whole.where("a = '90'").first()["b"] == value
