"""ratewatch: find communities (or any keys of an event stream) that are unusually active now.

The library is a set of DataFrame -> DataFrame transforms and column expressions that work the
same on batch tables and Structured Streaming sources:

* ``functions``  column expressions: lenient number parsing, text defaults, message decoding,
  window flooring and trend scoring.
* ``sources``    declared schemas and readers/writers for the comment export, the message
  deliveries, uploaded CSV files, the baseline table and the JSON snapshot.
* ``operators``  the relational work: ordered split, hourly baseline, live counters, the
  baseline/live join, trend ranking, reports, audits and sketches.
* ``streaming``  the counting stream with an idempotent versioned counter sink.
* ``plans``      end-to-end jobs that take ``(spark, data_dir)`` and return a DataFrame.
"""

__all__ = ["defaults"]
