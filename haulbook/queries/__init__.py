"""Every job as a function of `(spark, data_dir)` that returns its result as a DataFrame.

`data_dir` is a directory of tables, as described in `haulbook.sources.database`. It is treated as read-only:
a job that modifies tables works on a copy in scratch space. Where a result can be expressed in plain SQL,
the reference query is in `sql/<query>.sql`, and the tests check that the results match.
"""
