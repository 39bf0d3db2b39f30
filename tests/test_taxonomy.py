"""Tests for code classification, crosswalk mapping and weighted rollups on synthetic data."""

import pytest

from shiftgauge.operators import taxonomy
from shiftgauge.plans.occupations import compute_occupation_measures
from shiftgauge.sources.tables import SCHEMAS
from tests.support import create_df, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_classify_prefers_exact_match_then_longest_prefix(spark):
    rules = [
        ("11-1011", True, "exact"),
        ("11-10", False, "five"),
        ("11-1", False, "four"),
        ("11", False, "two"),
        ("12", True, "exact, so not a prefix"),
    ]
    codes = ["11-1011", "11-1021", "11-1111", "11-2011", "12-1011", "11"]
    result = taxonomy.classify_by_rules(
        create_df(spark, zip(codes), "code string"),
        create_df(spark, rules, "code_pattern string, is_exact boolean, label string"),
        code="code",
        label="label",
        default="none",
    )
    labels = dict(result.select("code", "label").collect())
    assert [labels[code] for code in codes] == [
        "exact",
        "five",
        "four",
        "two",
        "none",
        "two",
    ]


def test_crosswalk_copies_splits_averages_merges_and_is_not_transitive(spark):
    old_scores = {
        "split": 1.0,
        "left": 2.0,
        "right": 8.0,
        "unlisted": 3.0,
        "dead end": 5.0,
    }
    scores = [(code, "ability", None, score) for code, score in old_scores.items()]
    scores.append(("split", "observed", None, 9.0))
    crosswalk = [
        ("split", "a"),
        ("split", "left"),
        ("right", "both"),
        ("dead end", None),
    ]
    crosswalk += [("left", "both")] * 2
    result = compute_occupation_measures(
        create_df(spark, scores, SCHEMAS["occupation_scores"]),
        create_df(spark, crosswalk, SCHEMAS["code_crosswalk"]),
    )
    assert collect_sorted_tuples(result.select("occ_code", "ability", "observed")) == [
        ("a", 1, None),
        ("both", 4, None),
        ("dead end", 5, None),
        ("left", 1, None),
        ("split", None, 9),
        ("unlisted", 3, None),
    ]


def test_weighted_rollup_averages_each_measure_over_non_null_rows(spark):
    rows = [
        ("a", 10.0, 1.0),
        ("a", None, 3.0),
        ("b", 1.0, 0.0),
        ("c", 1.0, None),
        (None, 1.0, 1.0),
    ]
    df = create_df(spark, rows, "key string, x double, w double")
    result = taxonomy.weighted_rollup(df, "key", ["x"], "w")
    assert collect_sorted_tuples(result) == [
        ("a", 10, 4),
        ("b", None, 0),
        ("c", None, 0),
    ]
