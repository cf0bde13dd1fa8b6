"""The description of stored tables tells what was written, not what was meant."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee import jobs
from marquee.schemas import SCHEMAS


def test_wrongly_typed_table_shows(spark, scratch):
    for name, schema in SCHEMAS.items():
        table = spark.createDataFrame([], schema)
        if name == "title_ratings":
            table = table.withColumn("numVotes", F.col("numVotes").cast("string"))
        table.write.parquet(f"{scratch}/{name}.parquet")
    rows = jobs.describe_tables(spark, str(scratch)).collect()
    found = {(r.table_name, r.column_name): r.data_type for r in rows}
    assert found["title_ratings", "numVotes"] == "string"
    assert found["title_basics", "startYear"] == "int"
