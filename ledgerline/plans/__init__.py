"""The named jobs. Each is ``job(spark, tables_dir) -> DataFrame`` over the tables in ``tables_dir``
(loaders also take the caller's ``send``)."""
