"""Procurement, inventory and delivery analytics on Spark DataFrames.

The package is organised by role:

* ``sources``    - table schemas, typed readers, CSV and a versioned table store
* ``functions``  - Column-level helpers: rounding rules, rates, dates, measures
* ``operators``  - DataFrame-to-DataFrame building blocks (dedupe, joins, derived
                   columns, audits)
* ``plans``      - the reports: star-schema KPIs, delivery reports and dashboard views
* ``streaming``  - Structured Streaming versions of the incremental jobs
* ``jobs``       - runnable jobs of ``(spark, root)`` that read the stored tables
                   below ``root`` and return the result DataFrame
"""

__version__ = "0.1.0"
