"""Publishing the rental report: as a named view and as a CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from normalform.plans.model import RentalTables
from normalform.session import scratch_dir
from normalform.plans.rentals import REPORT_COLUMNS
from normalform.sources.csv_files import export_csv, read_csv_declared

REPORT_VIEW = "rental_report_lines"


def publish_view(spark: SparkSession, report: DataFrame, name: str = REPORT_VIEW) -> DataFrame:
    """Define (or redefine) ``name`` as the report and return a scan of it.

    ``createOrReplaceTempView`` never fails on a first definition, so the
    view can be defined any number of times.
    """
    report.createOrReplaceTempView(name)
    return spark.table(name)


def rental_report_view(spark: SparkSession, folder: str) -> DataFrame:
    """The rental report defined twice as a view and scanned."""
    tables = RentalTables.from_folder(spark, folder)
    publish_view(spark, tables.report("whole"))
    return publish_view(spark, tables.report("whole"))


def rental_report_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the rental report as CSV and return the file read back as text."""
    path = out or f"{scratch_dir(spark, 'rental_report_export')}/report_csv"
    export_csv(RentalTables.from_folder(spark, folder).report("whole"), path)
    return read_csv_declared(spark, path, REPORT_COLUMNS)
