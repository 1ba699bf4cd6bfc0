"""linewise: sports-odds analytics on Spark.

Saved JSON and HTML feeds of football (NFL) and baseball (MLB) odds, schedules and batting
statistics become typed tables; merges keep them current; boards, movement reports,
market statistics, sketches and models are DataFrame jobs over those tables.

Subpackages:

* ``functions`` - ``Column`` helpers (team nicknames, game keys, clocks, odds parsing).
* ``sources``   - table readers with fixed schemas, feed extraction, versioned table storage.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (latest rows, pairs, merges...).
* ``plans``     - named jobs that read a table folder and return a result DataFrame.
* ``streaming`` - Structured Streaming versions of the board, ingest and movement jobs.
"""

__version__ = "0.1.0"
