"""Film-catalogue analytics on Spark.

The package turns a catalogue of film listings (title, year, rating, reviews,
popularity, lead actor, director, genre, language), the raw CSV exports it is
loaded from, a feed of rating snapshots and a log of title lookups into the
analyses, headlines, lookups and reports a catalogue team needs.  Every job is
a lazy DataFrame plan built from Spark's own functions, so one code path runs
on a laptop and on a cluster.

Layout:

* ``sources``    reading catalogue tables and raw export lines
* ``functions``  column expressions shared by many jobs (parsing, rounding, text)
* ``operators``  the analyses themselves, DataFrame in, DataFrame out
* ``plans``      multi-step jobs that write tables: ingest, report, metric merge
* ``streaming``  Structured Streaming versions of the continuous jobs
* ``jobs``       one function per named query, taking (spark, base_dir)
"""

__version__ = "0.1.0"
