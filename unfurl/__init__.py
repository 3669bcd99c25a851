"""unfurl: nested, drifting JSON to analytics tables on Spark.

The package is a set of plain DataFrame-to-DataFrame functions plus job
functions that read named tables from a folder. Sub-packages:

- ``sources``   readers and writers: landed JSON files, JSON Lines, catalog tables
- ``functions`` Column expressions: token splitting, fingerprints, JSON tests, UTC dates
- ``operators`` reusable transformations: flattening, keys, joins, inference, graphs, sketches
- ``plans``     domain jobs: SBOM dependencies, warehouse loads, conversations, snapshots, staff
- ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
