"""Named jobs: each takes a session and the folder holding the raw tables and
returns a DataFrame. Jobs compose the operators and write their tables under
the session's shared folder (``spark.checkpoint.dir``)."""
