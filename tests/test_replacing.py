"""Tests that outputs and reports stay complete and readable if a replacement fails at any step."""

import json
from pathlib import Path

import pytest

from shiftgauge.run import Run
from shiftgauge.sources.files import Files
from shiftgauge.sources.replacing import VersionedPath, recover_pending_replacements
from tests.support import stop_at_call, collect_sorted_tuples


def make_two_file_writer(files, text):
    return lambda path: [files.write_json(f"{path}/{part}.json", text) for part in "ab"]


def content(path):
    return [json.loads(file.read_text()) for file in sorted(Path(path).glob("*.json"))]


@pytest.mark.parametrize(
    "step", [("write_json", 1), ("write_json", 2), ("exchange", 1)]
)
def test_replace_is_atomic_when_exchange_is_supported(
    spark, tmp_path, monkeypatch, step
):
    files = Files(spark)
    output = VersionedPath(files, f"{tmp_path}/table.csv")
    output.replace(make_two_file_writer(files, "old"))
    monkeypatch.setattr(
        Files, "rename", lambda *_: pytest.fail("the name was given up")
    )
    with stop_at_call(Files, *step):
        output.replace(make_two_file_writer(files, "new"))
    assert content(output.path) == ["old"] * 2
    assert (
        content(output.replace(make_two_file_writer(files, "newer"))) == ["newer"] * 2
    )
    assert ["old"] * 2 in map(content, tmp_path.glob("_versions/table.csv/*"))


@pytest.mark.parametrize("stop", [1, 2, 3, 4])
def test_rename_fallback_recovers_from_failure_at_each_step(
    spark, tmp_path, monkeypatch, stop
):
    monkeypatch.setattr(Files, "exchange", lambda *_: False)
    files = Files(spark)
    output = VersionedPath(files, f"{tmp_path}/table.csv")
    output.replace(make_two_file_writer(files, "old"))
    with stop_at_call(Files, "rename", stop):
        output.replace(make_two_file_writer(files, "new"))
    expected = ["old" if stop == 1 else "new"] * 2
    assert content(output.current()) == expected
    if stop == 2:
        with stop_at_call(Files, "rename", 2):
            output.repair()
        assert content(output.current()) == expected
    recover_pending_replacements(files, str(tmp_path))
    assert (output.current(), content(output.path)) == (output.path, expected)
    assert (
        content(output.replace(make_two_file_writer(files, "newer"))) == ["newer"] * 2
    )


@pytest.mark.parametrize("can_exchange", [True, False])
def test_failed_rerun_preserves_reports_and_exports(
    spark, tmp_path, monkeypatch, can_exchange
):
    if not can_exchange:
        monkeypatch.setattr(Files, "exchange", lambda *_: False)
    run = Run(spark, "absent", out_dir=tmp_path)
    for size in (5, 300, 2):
        run.report("sizes", size=size)
        run.export("reports/ids", spark.range(size))
    with stop_at_call(Files, "write_json"):
        run.report("sizes", size=0)
    with stop_at_call(Files, "exchange"):
        run.export("reports/ids", spark.range(9))
    assert run.files.read_json(run.path("reports/sizes.json")) == {"size": 2}
    ids_df = spark.read.csv(run.path("reports/ids.csv"), "id long", header=True)
    assert collect_sorted_tuples(ids_df) == [(0,), (1,)]
