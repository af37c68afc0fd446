"""Reading feeds from a series/kind folder tree of CSV files."""

import os

import pytest

from compare import plan
from gridcast.operators.clean import normalize_feed
from gridcast.sources.csv_tree import MissingFeedFilesError, scan_csv_tree, write_csv_tree
from gridcast.sources.tables import read_feeds


def test_round_trip_equals_long_feed(spark, small_dir, scratch_dir):
    long = normalize_feed(read_feeds(spark, small_dir))
    base = os.path.join(scratch_dir, "tree")
    write_csv_tree(long, base)
    got = scan_csv_tree(spark, base)
    assert got.exceptAll(long).count() == 0 and long.exceptAll(got).count() == 0


def test_labels_are_constants_of_a_folder(spark, small_dir, scratch_dir):
    base = os.path.join(scratch_dir, "tree-labels")
    write_csv_tree(normalize_feed(read_feeds(spark, small_dir)), base)
    # a filter on a label leaves only the folders it names
    files = scan_csv_tree(spark, base).where("series = 'demand' AND kind = 'actual'")
    assert plan(files).count("FileScan csv") == 1


def test_no_files_fails(spark, scratch_dir):
    with pytest.raises(MissingFeedFilesError):
        scan_csv_tree(spark, os.path.join(scratch_dir, "empty-tree"))


def test_file_without_value_fails(spark, scratch_dir):
    base = os.path.join(scratch_dir, "tree-no-value")
    leaf = os.path.join(base, "demand", "actual", "data.csv")
    os.makedirs(leaf)
    with open(os.path.join(leaf, "part-0.csv"), "w") as f:
        f.write("publishTime,startTime,reading,area_id\n"
                "2025-01-01T00:00:00.000Z,2025-01-01T00:30:00.000Z,1.0,1\n")
    with pytest.raises(Exception):
        scan_csv_tree(spark, base).collect()
