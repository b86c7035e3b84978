"""varejo: monthly retail sell-out loading on Apache Spark.

The library turns a retailer's monthly point-of-sale deliveries into a
conformed sell-out history.  It finds the delivery due next, lands its text
lines as an all-text raw batch, registers products it has not seen before
under gapless surrogate keys, cleans and types the rows, enriches them with
store and product dimensions, replaces restated rows in the history table,
publishes the batch and commits it in a load log that makes retries safe.

Layout:

* ``functions`` - column expressions (text keys, tax ids, decimal-comma
  numbers, month dates).
* ``operators`` - DataFrame-to-DataFrame steps of a load and audit reports.
* ``sources``   - table reading and writing, text and workbook deliveries.
* ``plans``     - whole loads over a warehouse: next delivery, catch-up,
  reload, restart and rebuild.
* ``streaming`` - continuous parsing of delivery lines.
* ``jobs``      - runnable entry points ``(spark, tables_dir)`` over a folder
  of input tables.
"""

__version__ = "0.1.0"
