"""End-to-end jobs.  Each public function takes ``(spark, source, **params)``,
where ``source`` is a folder of Parquet tables or a ``larder.sources.Tables``
set, and returns the job's result as a DataFrame (jobs that maintain a table
write it and return the committed table)."""
