"""tesoro: Spark jobs for a state treasury's public-finance ledgers.

The package cleans raw revenue, expenditure and budget-balance ledgers, loads
revenue incrementally with a load-control audit table, checks data quality and
computes the fiscal indicators: the quarterly budget balance, earmarked and
non-earmarked spending, inflation-adjusted spending growth, and own-source
revenue as a share of freely disposable revenue.

Layout:

* ``functions``  - Column-expression builders (text, amounts, dates, labels).
* ``sources``    - ledger and rate readers, schema validation, table sinks.
* ``operators``  - DataFrame -> DataFrame transformations.
* ``plans``      - model builds that write tables, the incremental replay and
                   the full pipeline; ``plans.jobs`` holds one entry point per
                   job taking ``(spark, data_dir)``.
* ``streaming``  - Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
