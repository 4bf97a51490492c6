"""docsnap: consolidate and monitor directories of medical practitioners on Spark.

The package turns landed crawl responses and staged spreadsheet rows into a
history of dated snapshots, detects changes between snapshots and reports
coverage and activity counts.  Every job is a DataFrame transformation; the
modules are grouped as

* ``sources``   - readers with explicit schemas, response triage, HTML and JSON
                  extraction, and the Parquet sinks;
* ``functions`` - column expressions (Python-compatible title case, label
                  folding, hashed ids, phone and name rules);
* ``operators`` - DataFrame -> DataFrame jobs (snapshots, KPIs, change
                  detection, dimensions, cleaning, analytics);
* ``plans``     - named jobs taking ``(spark, data_dir)``, one per report;
* ``streaming`` - Structured Streaming versions of ingestion and changelog.
"""

__version__ = "0.1.0"
