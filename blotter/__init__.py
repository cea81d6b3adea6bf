"""blotter: public-safety incident analytics on Spark DataFrames.

The package turns raw incident feeds (offence reports, county incident
reports, shift-labelled city incidents, published area crime rates and the
raw comma-separated feed files behind them) into cleaned tables, yearly
rates, top-k rankings and chart-ready report tables.

Layout:

* ``functions``  - column expressions: text parsing, trimming, keyword
  classification, line formatting.
* ``operators``  - ``DataFrame -> DataFrame`` building blocks: counting,
  shares, top-k, latest-version selection, sketches, series linking,
  similarity search and model fitting.
* ``sources``    - readers and writers: raw text folders, delimited fields,
  headed CSV results and versioned keyed tables.
* ``plans``      - the analyses, one function per job, each taking a
  ``SparkSession`` and the folder that holds the input tables.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
