"""ledgerline: Spark jobs for a product catalog and its multi-year sales.

The package is organised by role:

* ``sources``   - readers and writers for the catalog, sales, users and change requests
* ``functions`` - column expressions (order dates, money rounding, text folding)
* ``operators`` - reusable DataFrame building blocks (size-checked joins, ranking, numbering)
* ``plans``     - the queries themselves, as functions from DataFrames to DataFrames
* ``streaming`` - Structured Streaming versions of the sales and change jobs
* ``jobs``      - ready-to-run entry points taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
