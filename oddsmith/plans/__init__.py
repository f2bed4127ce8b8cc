"""Credit risk jobs, composed from the operators.

Every job is a function ``(spark, data_dir)`` that returns its main result. Jobs that also write
tables take an ``output_dir``; see :mod:`oddsmith.sources.runs` for the output layout. Where a result can
be expressed in plain SQL, ``sql/<job>.sql`` holds a DuckDB reference query that the tests compare against.
"""
