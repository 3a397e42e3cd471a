"""Built-in reports over the tables in a data directory, as functions of ``(spark, data_dir)``.

Reports that can be expressed in plain SQL have a reference query in an adjacent constant. These
queries target DuckDB and favor clarity over scalability; the tests compare the two results.
Reports that write datasets or models take an ``output`` directory, which defaults to a dedicated
path under ``spark.checkpoint.dir``. In both cases, a rerun overwrites the previous output.
"""
