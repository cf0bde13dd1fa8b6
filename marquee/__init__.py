"""marquee: batch and streaming analytics over a film catalogue on Spark.

The catalogue has four typed tables (titles, ratings, cast and crew credits,
people) loaded from tab-separated dumps.  Every report is a lazy DataFrame
built from Spark's own functions, so Catalyst prunes columns, pushes filters
into the Parquet scan and plans the shuffles.

Subpackages:

* ``functions``  column expressions: year arithmetic, dump-field parsing,
  ranked-list rendering.
* ``operators``  DataFrame operators: generic relational building blocks,
  title and people reports, the co-star graph, sketches and data checks.
* ``sources``    dump readers, Parquet conversion, partitioned copies, sinks.
* ``plans``      composite jobs: the catalogue reports and performer profiles.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

from marquee.catalog import Catalogue, load_catalogue

__all__ = ["Catalogue", "load_catalogue"]
