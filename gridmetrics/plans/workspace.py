"""Helpers that create isolated deployment folders and tables for each plan."""

from pyspark.sql import DataFrame, SparkSession

from gridmetrics.maintenance.window_table import append_windows
from gridmetrics.session import new_work_folder
from gridmetrics.sources.catalog import Namespace
from gridmetrics.sources.tables import Tables
from gridmetrics.sources.uploads import RestoredLanding, get_latest_uploads


def create_namespace(spark: SparkSession) -> Namespace:
    """Create a uniquely named namespace so that a plan never overwrites existing tables."""
    location = new_work_folder(spark, "metering")
    return Namespace(spark, location.rpartition("/")[2].replace("-", "_"), location)


def create_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Create a landing folder containing the latest upload for each file name."""
    landing = RestoredLanding(spark)
    landing.receive(get_latest_uploads(Tables(spark, data_dir).uploads))
    return landing.path


def create_window_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the window averages of all stored readings to a new folder and return its path."""
    folder = new_work_folder(spark, "windows")
    append_windows(Tables(spark, data_dir).readings, folder)
    return folder


def create_external_window_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register an external table over the output of :func:`create_window_folder`."""
    return create_namespace(spark).register_windows(
        create_window_folder(spark, data_dir)
    )
