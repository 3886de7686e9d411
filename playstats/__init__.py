"""playstats: play-by-play baseball analytics on Spark DataFrames.

The package turns yearly play-event files into enriched plays, rolls them up
to games and seasons, describes each season's distribution of hits, finds
slumps in each batter's game sequence and forecasts next-season hits with an
MLlib random forest.  Every step is a DataFrame-to-DataFrame function, so the
steps chain with ``DataFrame.transform`` and Catalyst plans them as a whole.

Layout:

* ``functions`` - column expressions (dates, flags, names, strict integers).
* ``sources``   - readers for the tables and raw event lines, and writers.
* ``operators`` - reusable relational pieces: guarded joins, named
  aggregates, chunked sequence windows, exact per-group order statistics,
  imputation.
* ``plans``     - the jobs: enrichment, season distribution, slumps,
  features, labels, forecast and ingest.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
