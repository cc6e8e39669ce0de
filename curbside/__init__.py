"""curbside: parking-sensor analytics on Apache Spark.

The package normalizes a wide sensor feed into a typed store of lots, spots,
drivers (user categories), sensors, reservations, parking stays and
availability readings, loads it under type and key checks, and answers
operational and historical questions with DataFrame and Spark SQL plans.

Layout:
    sources    -- table specs, readers and writers (Parquet, CSV, catalog)
    functions  -- column expressions for feed text and zoneless time
    operators  -- reusable distributed building blocks (keys, sequences,
                  intervals, constraints, joins)
    plans      -- the queries and jobs, one function per job
    streaming  -- Structured Streaming jobs over the feed
"""

__version__ = "0.1.0"
