"""Entry points that each run one job or report on a directory of input tables.

All take `(spark, data_dir)` and return a DataFrame. Those that write tables also accept an
`output_dir`, which defaults to a scratch directory that lasts until Spark exits.

Each module has a companion `<module>_sql` with equivalent DuckDB queries. These are written
independently of the Spark code, and the tests compare the results of the two.
"""
