"""ledgerflow: collection orders, funds blocks and payment-document export on Spark.

The package turns a bank back office's record-at-a-time routines into whole-table
DataFrame jobs:

* ``operators.blocks``: status of funds blocks, the create / correct / recall
  lifecycle driven by tax-authority collection orders, and its audit trail.
* ``operators.export``: enrichment, classification and rendering of payment
  orders into five tagged ledger layouts.
* ``plans``: end-to-end pipelines and the ``(spark, root)`` jobs over a folder of
  Parquet tables.
* ``streaming``: the same pipelines as Structured Streaming queries.
* ``sources``: typed readers and the writers for snapshots and export files.
"""

__version__ = "0.1.0"
