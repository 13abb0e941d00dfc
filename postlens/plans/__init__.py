"""End-to-end jobs over a folder of tables.

Each public function takes ``(spark, data_dir)``: it reads the tables it needs
from ``data_dir`` (``<name>.parquet``), runs one job or report, writes what the
job writes (reports, models, archives) under the session's shared folder, and
returns the result as a DataFrame. Modules with ``*_SQL`` constants hold the
same result stated as plain SQL over the tables, used to cross-check the jobs.
"""
