"""ledgerline: prepare, batch, deliver and reconcile business records on Spark.

The package moves records out of a CRM and into an ERP as Spark jobs:

* ``functions``  Column-to-Column cleaners, recoders and status helpers.
* ``sources``    Readers and writers for feeds (CSV exports) and source tables.
* ``operators``  DataFrame operators: row positions, batching, conforming
                 joins and filters, delivery with a ledger, ledger views.
* ``plans``      The named jobs (export, audits, loads), each a function of
                 ``(spark, tables_dir)`` returning a DataFrame.
* ``streaming``  Structured Streaming views of the delivery ledger.
"""

__version__ = "0.1.0"
