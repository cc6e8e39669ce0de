"""Jobs and queries. Each public job takes ``(spark, source, **params)``.

``source`` is a folder holding ``<table>.parquet`` files or a
``curbside.sources.Tables``; the job returns a DataFrame (and, for jobs that
maintain data, writes its tables below the session's work folder first).
"""
