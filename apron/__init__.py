"""apron: ground-time analytics for airline operations on Spark.

The library masters raw flight records into a one-row-per-flight Silver table,
keeps it current from rolling daily correction feeds, and measures how much of
each day (and of each night) every aircraft spends on the ground, credited to
the airline that flew it most that day.

Layout:

* ``apron.functions``  - Column expressions (clock decoding, blanks, overlaps).
* ``apron.sources``    - reading delivered files, lineage stamps, table writes.
* ``apron.operators``  - DataFrame -> DataFrame transformations: preparation,
  mastering, quality checks, profiling and interval analytics.
* ``apron.plans``      - the batch jobs that chain them: full refresh and the
  daily incremental update.
* ``apron.streaming``  - the same daily jobs driven by Structured Streaming.
* ``apron.jobs``       - one ``(spark, source_dir)`` entry point per report.
"""

from apron.schema import FLIGHT_KEY
