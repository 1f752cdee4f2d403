"""End-to-end jobs.  Each job takes ``(spark, data_dir)``, reads the named
tables of ``data_dir`` and returns a DataFrame.  Jobs that must keep their
result write it under the session's shared work folder
(:func:`keepwise.session.work_root`).

Where a job's result can be stated in SQL, the SQL sits beside it as a
constant ending in ``_SQL``; it runs over the same tables registered as views
under their own names and serves as an independent check of the job.
"""
