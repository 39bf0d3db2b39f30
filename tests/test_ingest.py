"""Tests for source file ingestion. Inline test files are synthetic and intentionally corrupted."""

import csv
import io
import re
from datetime import date

import pandas as pd
import pytest

from shiftgauge.errors import SchemaError
from shiftgauge.plans import exposure, incremental, ingest, pairs
from shiftgauge.sources import publishers
from shiftgauge.sources.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    stop_at_call,
    collect_sorted_tuples,
    write_tables,
)
from tests.workbooks import parse_sheet_cells, build_sheet_xml, build_workbook

POSTING_HEADER = b"dateString,sectorName,value\n"


def fetch_sample_files(connection, kind):
    query = "SELECT file_name, series_id, content FROM source_files WHERE kind = ? ORDER BY 1"
    return connection.execute(query, [kind]).fetchall()


def number(text):
    return float(text) if re.fullmatch(r"-?(\d+\.?\d*|\.\d+)", text or "") else None


def day(text):
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    except ValueError:
        return None


def parse_named_fields(content, columns):
    """Yield (record number, selected fields) per CSV record; fields are None if it is malformed."""
    records = [
        r for r in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="")) if r
    ]
    if records and set(columns) <= set(header := records[0]):
        for record_no, record in enumerate(records[1:], 1):
            well_formed = len(record) == len(header)
            yield record_no, (
                [record[header.index(name)] for name in columns]
                if well_formed
                else None
            )


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


@pytest.mark.parametrize(
    ("job", "kind", "layout", "ends_in_number"),
    [
        (ingest.ingest_employment_workbooks, "employment", publishers.EMPLOYMENT, True),
        (ingest.ingest_crosswalk_workbooks, "crosswalk", publishers.CROSSWALK, False),
        (ingest.ingest_score_workbooks, "scores", publishers.REGIONAL_SCORES, True),
    ],
)
def test_ingests_sample_workbooks(
    spark, data_dir, duck, job, kind, layout, ends_in_number
):
    expected = []
    for name, _, content in fetch_sample_files(duck, kind):
        rows = parse_sheet_cells(content, layout.tab)
        header = {
            text: column
            for column, text in reversed(rows.get(layout.header_row, {}).items())
        }
        for row_no, cells in rows.items():
            if row_no > layout.header_row and set(layout.columns.values()) <= set(
                header
            ):
                *texts, last = (
                    cells.get(header[title]) or None
                    for title in layout.columns.values()
                )
                if any(texts) or last:
                    expected.append(
                        (name, row_no, *texts, number(last) if ends_in_number else last)
                    )
    assert collect_sorted_tuples(job(spark, data_dir)) == expected != []


def test_ingests_sample_observation_files(spark, data_dir, duck):
    expected = [
        (name, record_no, series_id, day(fields[0]), number(fields[1]))
        for name, series_id, content in fetch_sample_files(duck, "observations")
        for record_no, fields in parse_named_fields(
            content, ["observation_date", series_id]
        )
        if fields and day(fields[0])
    ]
    assert (
        collect_sorted_tuples(ingest.ingest_observation_files(spark, data_dir))
        == expected
        != []
    )


def test_ingests_sample_posting_files(spark, data_dir, duck):
    expected = []
    for name, _, content in fetch_sample_files(duck, "postings"):
        for record_no, fields in parse_named_fields(
            content, ["sectorName", "dateString", "value"]
        ):
            parsed = (
                [fields[0] or None, day(fields[1]), number(fields[2])]
                if fields
                else [None] * 3
            )
            verdict = ["no_sector", "bad_date", "no_value", "ok"][
                [*parsed, None].index(None)
            ]
            expected.append(
                (name, record_no, *parsed, verdict if fields else "malformed")
            )
    assert (
        collect_sorted_tuples(ingest.ingest_posting_files(spark, data_dir))
        == expected
        != []
    )


def test_workbook_ingestion_handles_edge_cases_and_rejects_invalid_files(
    spark, tmp_path
):
    sheet_xml = build_sheet_xml(
        {
            1: ["Score", "SOC Code", "Score"],
            2: [1e-7, " 007", 9],
            4: ["1e3", None],
            5: [None, "", 9],
        }
    )
    row_without_refs = '<row><c t="b"><v>1</v></c><c t="s"><v>0</v></c></row>'
    rich_text = "<si><r><t>A&amp;</t></r><r><t>B</t></r><rPh><t>hint</t></rPh></si>"
    valid_workbook = build_workbook(
        {
            "Notes": build_sheet_xml({1: ["text"]}),
            "Appendix A": sheet_xml + row_without_refs,
        },
        rich_text,
    )
    invalid_files = {
        "cut off.xlsx": valid_workbook[:-40],
        "breaks halfway.xlsx": build_workbook({"Appendix A": sheet_xml + "<row><c>"}),
        "no tab.xlsx": build_workbook({"appendix a": sheet_xml}),
        "no column.xlsx": build_workbook(
            {"Appendix A": build_sheet_xml({1: ["SOC Code"], 2: ["x"]})}
        ),
        "low header.xlsx": build_workbook(
            {"Appendix A": build_sheet_xml({2: ["SOC Code", "Score"], 3: ["x", 1]})}
        ),
    }
    name = "100% a+b Süd.xlsx"
    folder = write_files(tmp_path / "in", {name: valid_workbook, **invalid_files})

    result = ingest.ingest_score_workbooks(
        spark, "", folder=folder, out_dir=tmp_path / "out"
    )
    assert collect_sorted_tuples(result) == [
        (name, 2, " 007", 1e-7),
        (name, 4, None, None),
        (name, 6, "A&B", None),
    ]
    rejected = pd.read_parquet(tmp_path / "out/rejected_files/scores")
    assert sorted(rejected.file_name) == sorted(invalid_files) and rejected.reason.all()


def test_observation_ingestion_quarantines_bad_records_and_rejects_invalid_files(
    spark, tmp_path
):
    records = ['"1.5",2020-01-01,9', "", ".,2020-02-01,9", "2,2020-02-30,9", '""']
    valid_csv = "\r\n".join(["\ufeffJOBS,observation_date,JOBS", *records])
    invalid_files = {
        "LATIN.csv": b"observation_date,LATIN\n" + b"2020-01-01,1\n" * 2000 + b"\xff",
        "OTHER.csv": b"observation_date,JOBS\n2020-01-01,1\n",
        "EMPTY.csv": b"",
    }
    folder = write_files(
        tmp_path / "in", {"JOBS.csv": valid_csv.encode(), **invalid_files}
    )

    result = ingest.ingest_observation_files(spark, "", folder=folder, out_dir=tmp_path)
    assert collect_sorted_tuples(result.drop("file_name")) == [
        (1, "JOBS", date(2020, 1, 1), 1.5),
        (2, "JOBS", date(2020, 2, 1), None),
    ]
    quarantined = pd.read_parquet(tmp_path / "quarantine/observation_files")
    assert sorted(zip(quarantined.record_no, quarantined.verdict)) == [
        (3, "bad_date"),
        (4, "malformed"),
    ]
    assert sorted(
        pd.read_parquet(tmp_path / "rejected_files/observations").file_name
    ) == sorted(invalid_files)


def test_posting_files_load_exactly_once_across_failures_and_reruns(spark, tmp_path):
    def load():
        return collect_sorted_tuples(
            ingest.ingest_posting_files(spark, "", folder=folder, out_dir=tmp_path)
        )

    first_csv = POSTING_HEADER + b'2024-01-01," A,\r\n""B"" ",1\n2024-01-01,,x\n'
    folder = write_files(tmp_path / "in", {"a.csv": first_csv})
    expected = [
        ("a.csv", 1, ' A,\r\n"B" ', date(2024, 1, 1), 1, "ok"),
        ("a.csv", 2, None, date(2024, 1, 1), None, "no_sector"),
    ]
    assert load() == expected

    write_files(tmp_path / "in", {"b.csv": POSTING_HEADER + b"2024-01-02,C,2"})
    with stop_at_call(VersionedTable, "_commit"):
        load()
    expected.append(("b.csv", 1, "C", date(2024, 1, 2), 2, "ok"))
    assert load() == load() == expected
    assert len(pd.read_parquet(tmp_path / "ingested/postings")) == 2


DOWNLOADS = {
    "price_quotes/market.tsv": b"Date\tOpen\tHigh\tLow\tClose\tAdj Close\tVolume\n"
    b"Feb 1, 2019\t1\t1\t1\t2,000.00\t1\t-\nJan 1, 2019\t1\t1\t1\t1,000.00\t1\t-\n",
    "series_observations/JOBS.csv": b"observation_date,JOBS\n2019-01-01,30\n2019-02-01,50\n",
    "daily_series/ads.csv": b"dateString,value\n2019-01-01,.01\n2019-01-02,.03\n2019-02-01,.03\n",
    "code_crosswalk/links.xlsx": build_workbook(
        {
            "Links": build_sheet_xml(
                {
                    1: ["Title"],
                    9: ["2010 SOC Code", "2018 SOC Code"],
                    10: ["11-0001", "11-0002"],
                }
            )
        }
    ),
    "occupation_employment/jobs.xlsx": build_workbook(
        {
            "Jobs": build_sheet_xml(
                {
                    1: list(publishers.EMPLOYMENT.columns.values()),
                    2: ["11-0002", "Chiefs", "detailed", "000000", 1200],
                }
            )
        }
    ),
    "occupation_scores/task_share/a.csv": b"soc2010,genaiexp_estz_total\n11-0001,.25\n",
    "occupation_scores/rating/b.csv": b"O*NET-SOC Code,dv_rating_beta\n"
    b"11-0002.01,1\n11-0002.02,0\n",
}


def test_imported_downloads_are_readable_by_downstream_jobs(spark, tmp_path):
    reference_files = {
        "sector_rules.csv": b"code_pattern,is_exact,sector_name\n11,false,Leading\n",
        "series_catalog.json": b"""
            {"series_id": "market", "series_name": "Market", "feed": "quotes", "multiplier": 1}
            {"series_id": "JOBS", "feed": "observations", "compare_with": ["market"]}
            {"series_id": "ads", "feed": "daily", "multiplier": 100, "compare_with": ["market"]}
        """,
    }
    tables_dir = write_files(tmp_path / "tables", reference_files)
    publishers.import_downloads(
        spark, write_files(tmp_path / "downloads", DOWNLOADS), tables_dir
    )

    assert collect_sorted_tuples(pairs.pre_cutoff_fit(spark, tables_dir)) == [
        ("market", "JOBS", 2, pytest.approx(10), pytest.approx(0.02)),
        ("market", "ads", 2, pytest.approx(1), pytest.approx(0.001)),
    ]
    assert collect_sorted_tuples(exposure.sector_measures(spark, tables_dir)) == [
        ("Leading", None, None, None, 0.25, 0.5, 1200)
    ]


def test_import_fails_before_writing_on_corrupt_download(spark, tmp_path):
    downloads_dir = write_files(
        tmp_path / "downloads", DOWNLOADS | {"code_crosswalk/bad.xlsx": b"?"}
    )
    with pytest.raises(SchemaError, match="bad.xlsx"):
        publishers.import_downloads(spark, downloads_dir, str(tmp_path / "tables"))
    assert not (tmp_path / "tables").exists()


def test_feed_import_sets_area_id_and_quarantines_malformed_records(spark, tmp_path):
    feed = POSTING_HEADER + b"2024-01-01,A,1\n2024-01-02,A,1,234.5\n"
    downloads_dir = write_files(tmp_path / "in", {"sector_postings/a.csv": feed})
    tables_dir = tmp_path / "out"
    publishers.import_downloads(spark, downloads_dir, str(tables_dir), area_id=7)
    current = collect_sorted_tuples(incremental.postings_upsert(spark, tables_dir))
    assert [row[:4] for row in current] == [("A", 7, date(2024, 1, 1), 1)]
    assert len(pd.read_parquet(tables_dir / "sector_postings.parquet")) == 1
    quarantined = collect_sorted_tuples(
        spark.read.parquet(f"{tables_dir}/quarantine/sector_postings")
    )
    assert quarantined == [("a.csv", 2, ["2024-01-02", "A", "1", "234.5"])]


def test_builds_panel_and_input_tables_from_mixed_file_types(spark, tmp_path):
    files = {
        "links.xlsx": DOWNLOADS["code_crosswalk/links.xlsx"],
        "jobs.xlsx": DOWNLOADS["occupation_employment/jobs.xlsx"],
        "scores.xlsx": build_workbook(
            {
                "Appendix A": build_sheet_xml(
                    {1: ["SOC Code", "Score"], 2: ["11-0001", 1.5]}
                )
            }
        ),
        "ads.csv": POSTING_HEADER
        + b"2024-01-01,Leading,1\n2024-01-09,Leading,3\n2024-02-01,B,4\nx\n",
        "damaged.xlsx": b"?",
    }
    rules_dir = write_tables(
        tmp_path / "rules", sector_rules=[("11", False, "Leading")]
    )
    folder = write_files(tmp_path / "in", files)
    assert collect_sorted_tuples(
        ingest.panel_from_downloads(spark, rules_dir, folder, out_dir=tmp_path)
    ) == [
        ("B", date(2024, 2, 1), 1, 4, None, None),
        ("Leading", date(2024, 1, 1), 2, 2, 1.5, 1200),
    ]
    assert set(pd.read_parquet(tmp_path / "rejected_files/downloads").file_name) == {
        "damaged.xlsx"
    }
    assert list(pd.read_parquet(tmp_path / "quarantine/downloads").verdict) == [
        "malformed"
    ]
    sectors = exposure.sector_measures(spark, tmp_path / "tables")
    assert collect_sorted_tuples(
        sectors.select("sector_name", "ability", "weight")
    ) == [("Leading", 1.5, 1200)]
    assert incremental.postings_upsert(spark, tmp_path / "tables").count() == 3


def test_sample_panel_matches_individual_job_outputs(spark, data_dir, tmp_path):
    panel = ingest.panel_from_downloads(spark, data_dir, out_dir=tmp_path)
    records = (
        ingest.ingest_posting_files(spark, data_dir).where("verdict = 'ok'").toPandas()
    )
    records["month_start"] = [
        report_date.replace(day=1) for report_date in records.report_date
    ]
    monthly_values = records.groupby(
        ["sector_name", "month_start"], as_index=False
    ).value
    sectors = exposure.sector_measures(spark, tmp_path / "tables").toPandas()
    expected = monthly_values.agg(n_rows="size", mean_value="mean").merge(
        sectors, "left", "sector_name"
    )
    assert_same_rows(panel, expected[panel.columns])
