"""Reading dump files in one scan."""

from __future__ import annotations

import gzip

from marquee.sources.dumps import read_dump_lines


def test_only_the_first_line_of_each_file_is_skipped(spark, scratch):
    # The header comes again as a data line, and files are cut into many splits.
    body = ["id\tname", "", "\t", *(f"{i}\tx" for i in range(2000))]
    for n in range(3):
        (scratch / f"{n}.tsv").write_text("\n".join(["id\tname", *body]) + "\n")
    (scratch / "3.tsv.gz").write_bytes(gzip.compress("\n".join(["", *body]).encode()))
    (scratch / "4.tsv").write_text("id\tname\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for split in ("1000", size):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            lines = read_dump_lines(spark, str(scratch))
            found = sorted(r.line for r in lines.collect())
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        assert found == sorted([line for line in body if line] * 4)
    assert lines._jdf.queryExecution().executedPlan().toString().count("FileScan text") == 1
