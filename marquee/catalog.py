"""Loading the catalogue tables and locating the shared working folder."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one catalogue table stored as ``<folder>/<name>.parquet``.

    The declared schema is applied on read, so a file with extra columns or a
    different column order still yields the positional layout.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Catalogue:
    """The four catalogue tables as lazy DataFrames."""

    basics: DataFrame
    ratings: DataFrame
    principals: DataFrame
    names: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "title_basics": self.basics,
            "title_ratings": self.ratings,
            "title_principals": self.principals,
            "name_basics": self.names,
        }


def load_catalogue(spark: SparkSession, folder: str) -> Catalogue:
    """Scan the four catalogue tables kept under ``folder``."""
    return Catalogue(
        basics=read_table(spark, folder, "title_basics"),
        ratings=read_table(spark, folder, "title_ratings"),
        principals=read_table(spark, folder, "title_principals"),
        names=read_table(spark, folder, "name_basics"),
    )


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and job outputs.

    This is the session's checkpoint directory (``spark.checkpoint.dir``),
    which a cluster places on shared storage so that any executor can read
    what another one wrote.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that write intermediate tables"
        )
    return found.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder, for one run's output."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def drop_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the calling job has written itself in this run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
