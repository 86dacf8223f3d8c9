"""Job entry points. Each takes a SparkSession and a ledger directory and returns a DataFrame.

Jobs that write output accept `out_dir`, which defaults to a new directory under the session's
`spark.checkpoint.dir`. To resume an interrupted job, rerun it with the same `out_dir`.
"""
