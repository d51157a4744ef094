"""playlog: Spark jobs for play-by-play game logs.

The package turns stored game logs (raw CSV lines, landed CSV files and fetched
web pages) into typed, ordered plays and into per-game score reports, for every
team and season in one job.  The building blocks are plain DataFrame operators
for keyed, ordered event tables:

* ``playlog.functions``  column functions (clock, score, period and text parsing)
* ``playlog.operators``  generic ordered-log operators (first/last per key,
  forward fill, ranked distinct union, row before a match, small dimensions)
* ``playlog.sources``    table readers, landed-file and web-page extraction, sinks
* ``playlog.plans``      the composed jobs: cleaning, reports, game analytics
* ``playlog.streaming``  incremental ingestion of landed files and fetched pages
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
