"""Publisher file layouts and ingestion of downloaded files into input tables."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from shiftgauge.errors import SchemaError
from shiftgauge.session import checkpoint
from shiftgauge.sources.deliveries import (
    SERIES_ID_HEADER,
    Layout,
    SheetLayout,
    TextLayout,
    decode_files,
    read_folder,
    rejected_files,
)
from shiftgauge.sources.files import Files
from shiftgauge.sources.tables import SCHEMAS

# Column headers, worksheets and header rows used in the publishers' source files.
EMPLOYMENT = SheetLayout(
    {
        "occ_code": "OCC_CODE",
        "occ_title": "OCC_TITLE",
        "o_group": "O_GROUP",
        "naics": "NAICS",
        "tot_emp": "TOT_EMP",
    }
)
CROSSWALK = SheetLayout(
    {"old_code": "2010 SOC Code", "new_code": "2018 SOC Code"}, header_row=9
)
REGIONAL_SCORES = SheetLayout(
    {"occ_code": "SOC Code", "score": "Score"}, tab="Appendix A"
)
OBSERVATIONS = TextLayout(
    {"observation_date": "observation_date", "value": SERIES_ID_HEADER}
)
DAILY_SERIES = TextLayout({"date_string": "dateString", "value": "value"})
SECTOR_FEED = TextLayout({**DAILY_SERIES.columns, "sector_name": "sectorName"})
PRICE_HISTORY = TextLayout(
    {
        "quote_date": "Date",
        "open_price": "Open",
        "high_price": "High",
        "low_price": "Low",
        "close_price": "Close",
        "adj_close": "Adj Close",
        "volume": "Volume",
    },
    separator="\t",
)

# Default area ID for imported rows, since the published feeds do not include a reporting area.
DEFAULT_AREA = 0

# Layouts keyed by download subdirectory: `<table>`, or `<table>/<measure>` for scores.
FOLDER_LAYOUTS = {
    "price_quotes": PRICE_HISTORY,
    "series_observations": OBSERVATIONS,
    "daily_series": DAILY_SERIES,
    "sector_postings": SECTOR_FEED,
    "adjusted_postings": SECTOR_FEED,
    "remote_shares": SECTOR_FEED,
    "occupation_employment": EMPLOYMENT,
    "code_crosswalk": CROSSWALK,
    "occupation_scores/ability": SheetLayout(
        {"occ_code": "SOC Code", "score": "AIOE"}, tab="Appendix A"
    ),
    "occupation_scores/observed": TextLayout(
        {"occ_code": "occ_code", "title": "title", "score": "observed_exposure"}
    ),
    "occupation_scores/applicability": TextLayout(
        {"occ_code": "SOC Code", "score": "ai_applicability_score"}
    ),
    "occupation_scores/task_share": TextLayout(
        {"occ_code": "soc2010", "score": "genaiexp_estz_total"}
    ),
    "occupation_scores/rating": TextLayout(
        {"occ_code": "O*NET-SOC Code", "score": "dv_rating_beta"}
    ),
}


def import_downloads(
    spark: SparkSession,
    download_dir: str,
    data_dir: str,
    layouts: Mapping[str, Layout] = FOLDER_LAYOUTS,
    area_id: int = DEFAULT_AREA,
) -> list[str]:
    """Ingest downloaded files into Parquet input tables and return the table names.

    `series_id` comes from the file name and `received_at` from the file's modification time.
    Sector feed rows are assigned `area_id`. Records with the wrong field count are written as text
    under `quarantine/`. An unreadable file aborts the import before anything is written.
    """
    files, dfs_by_table = Files(spark), {}
    for subfolder, layout in layouts.items():
        if files.exists(f"{download_dir}/{subfolder}"):
            table, _, measure = subfolder.partition("/")
            df = _read_downloads(spark, f"{download_dir}/{subfolder}", layout)
            df = df.withColumns({"measure": lit(measure), "area_id": lit(area_id)})
            dfs_by_table.setdefault(table, []).append(df)
    for table, dfs in dfs_by_table.items():
        df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        valid_df = conform_to_schema(df.filter(isnull("malformed")), table)
        valid_df.write.parquet(f"{data_dir}/{table}.parquet", mode="overwrite")
        malformed_df = df.select("file_name", "position", "malformed").dropna(
            subset="malformed"
        )
        malformed_df.write.parquet(f"{data_dir}/quarantine/{table}", mode="overwrite")
    return list(dfs_by_table)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the table's declared columns, filling missing ones (e.g. title) with null."""
    schema = StructType.fromDDL(SCHEMAS[table])
    padded_df = df.withColumns(
        dict.fromkeys(set(schema.names) - set(df.columns), lit(None))
    )
    return padded_df.select(
        [col(field.name).try_cast(field.dataType) for field in schema]
    )


def _read_downloads(spark: SparkSession, folder: str, layout: Layout) -> DataFrame:
    files_df = read_folder(spark, folder)
    decoded_df = checkpoint(decode_files(files_df, layout))
    if rejected_file := rejected_files(decoded_df).first():
        raise SchemaError(f"{folder}/{rejected_file.file_name}: {rejected_file.reason}")
    return decoded_df.join(files_df.select("file_name", "received_at"), "file_name")
