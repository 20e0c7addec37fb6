"""pollstar: survey exports to a star schema and its analyses, on Spark.

The package cleans raw developer-survey exports, loads them into a star schema
(three dimensions and one fact table) with stable surrogate keys and repeatable
upserts, checks data quality, and answers ranking, percentile and peer
questions over the stored star.  Every job is a DataFrame plan built from
native Spark expressions so that Catalyst can push filters into the scans and
keep the work inside whole-stage code generation.

Sub-packages:

* ``functions``  column expressions: cleaning, number parsing, exact rounding
* ``sources``    table readers, CSV sources and sinks, the snapshot store
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs (loads, analyses, reports)
* ``streaming``  Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
