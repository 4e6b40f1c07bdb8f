"""End-to-end jobs over a data set folder.

Each public function takes ``(spark, root, **parameters)``, where ``root`` is
a folder holding the raw tables as Parquet (see
:mod:`reelpulse.sources.tables`), and returns the job's result as a
DataFrame.  Parameters default to the production settings.
"""
