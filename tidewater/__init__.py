"""tidewater: Spark-native analytics jobs for listening, course, trip, venue and web-page data.

The package is organised by role:

* ``sources``   -- declared table schemas, file readers and table sinks (keyed stores, loads).
* ``functions`` -- column expressions and the one Arrow-batched HTML parser.
* ``operators`` -- generic DataFrame operators: ordering, profiling, distributions, search.
* ``plans``     -- domain jobs built from the above (listening, courses, trips, pages, crawl).
* ``streaming`` -- Structured Streaming versions of the link, de-duplication and KPI jobs.

Every job is a function of DataFrames (or of a session and a table folder) that returns a
DataFrame, so Catalyst sees one plan and can push filters and prune columns into the scans.
"""

__version__ = "0.1.0"
