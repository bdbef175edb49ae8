"""The yearly registry report for SQL users, implemented as Spark SQL queries over catalog tables and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallygrove.datasets import (
    COMPLETED,
    PHARMA_LAYOUT,
    REPORT_YEAR,
    TRIAL_LAYOUT,
    FileLayout,
    get_table_path,
)
from tallygrove.functions.months import MONTH_NAMES, parse_month
from tallygrove.functions.names import string_array_literal
from tallygrove.functions.quoting import csv_options
from tallygrove.operators.ranking import rank_all
from tallygrove.plans.registry.questions import TOP_CONDITIONS, TOP_SPONSORS
from tallygrove.plans.reports.trial_report import union_answers
from tallygrove.sources.catalog import DEFAULT_DATABASE, Database
from tallygrove.sources.delimited import drop_header_rows
from tallygrove.storage import is_parquet

SNAPSHOT_VIEW = "snapshot_trials"
MONTHLY_VIEW = "completed_per_month"

STUDIES_SQL = f"SELECT 1 AS place, string(NULL) AS item, count(DISTINCT id) AS n FROM {SNAPSHOT_VIEW}"

# This query has no LIMIT, so ranks are added afterwards: row_number() would process the whole result in a single task.
TYPES_SQL = (
    f"SELECT study_type AS item, count(*) AS n FROM {SNAPSHOT_VIEW} GROUP BY study_type"
)

CONDITIONS_SQL = f"""
WITH leaders AS (
    SELECT item, count(*) AS n
    FROM {SNAPSHOT_VIEW} LATERAL VIEW explode(split(conditions, ',')) AS item
    WHERE item <> ''
    GROUP BY item
    ORDER BY n DESC, item
    LIMIT {TOP_CONDITIONS}
)
SELECT row_number() OVER (ORDER BY n DESC, item) AS place, item, n FROM leaders ORDER BY place
"""

SPONSORS_SQL = f"""
WITH counted AS (
    SELECT sponsor AS item, count(*) AS n FROM {SNAPSHOT_VIEW} GROUP BY sponsor
), parents AS (
    SELECT DISTINCT parent_company AS item FROM IDENTIFIER(:pharma)
), leaders AS (
    SELECT item, n
    FROM counted LEFT ANTI JOIN parents USING (item)
    ORDER BY n DESC, item NULLS LAST
    LIMIT {TOP_SPONSORS}
)
SELECT row_number() OVER (ORDER BY n DESC, item NULLS LAST) AS place, item, n FROM leaders ORDER BY place
"""

MONTHLY_VIEW_SQL = f"""
WITH counted AS (
    SELECT month(completion_month) AS month_no, count(*) AS n
    FROM {SNAPSHOT_VIEW}
    WHERE status = '{COMPLETED}' AND year(completion_month) = :year
    GROUP BY ALL
)
SELECT month_no, month_name, n FROM counted JOIN IDENTIFIER(:months) USING (month_no)
"""

MONTHS_SQL = f"SELECT month_no AS place, month_name AS item, n FROM {MONTHLY_VIEW} ORDER BY place"


def report_from_catalog(
    spark: SparkSession,
    trial_location: str,
    pharma_location: str,
    year: int,
    database_name: str = DEFAULT_DATABASE,
    by_header: bool = False,
) -> dict[str, DataFrame]:
    """Set up the catalog and run the five registry queries on the snapshot for ``year``.

    Creates the external tables ``trials`` and ``pharma``, the managed table ``months``, and the temporary views
    ``snapshot_trials`` and ``completed_per_month``. All five are replaced on a rerun.
    Locations ending in ``.parquet`` are read as Parquet, and others as delimited files with a header. With
    ``by_header``, column names come from the header and may be in any order, provided all files use the same order.
    """
    database = Database.open(spark, database_name)
    trials = _register_external_table(
        database, "trials", trial_location, TRIAL_LAYOUT, by_header
    )
    _register_external_table(
        database, "pharma", pharma_location, PHARMA_LAYOUT, by_header
    )
    months = spark.tvf.posexplode(string_array_literal(MONTH_NAMES)).selectExpr(
        "col AS month_name", "pos + 1 AS month_no"
    )
    database.rebuild_managed("months", "month_name string, month_no int", months)

    year_lit = lit(f"{year:04d}")
    with_year = (
        trials
        if "file_year" in trials.columns
        else trials.withColumn("file_year", year_lit)
    )
    snapshot = with_year.filter(col("file_year") == year_lit).withColumn(
        "completion_month", parse_month(col("completion"))
    )
    snapshot.createOrReplaceTempView(SNAPSHOT_VIEW)
    monthly_counts = spark.sql(
        MONTHLY_VIEW_SQL, {"year": year, "months": database.full_name("months")}
    )
    monthly_counts.createOrReplaceTempView(MONTHLY_VIEW)

    return {
        "studies": spark.sql(STUDIES_SQL),
        "types": rank_all(spark.sql(TYPES_SQL), "item")
        .select("place", "item", "n")
        .orderBy("place"),
        "conditions": spark.sql(CONDITIONS_SQL),
        "sponsors": spark.sql(SPONSORS_SQL, {"pharma": database.full_name("pharma")}),
        "months": spark.sql(MONTHS_SQL),
    }


def trial_report_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 2021 report with SQL queries over the ``trials`` and ``pharma`` catalog tables."""
    locations = get_table_path(data_dir, "trials"), get_table_path(data_dir, "pharma")
    return union_answers(report_from_catalog(spark, *locations, REPORT_YEAR))


def _register_external_table(
    database: Database, table: str, location: str, layout: FileLayout, by_header: bool
) -> DataFrame:
    """Register the files as an external table, and return its records."""
    if is_parquet(location):
        return database.register_external(table, location, "parquet")
    options = csv_options(layout.separator)
    table_options = {**options, "header": "true", "enforceSchema": str(not by_header)}
    raw = database.register_external(
        table,
        location,
        "csv",
        None if by_header else layout.text_schema(),
        table_options,
    )
    header = database.spark.read.options(**options).csv(location, raw.schema).first()
    records = drop_header_rows(raw, header) if header else raw
    return records.withColumnsRenamed(
        dict(zip(layout.titles, layout.fields, strict=True))
    )
