"""stridekit: batch and streaming analytics for road-race results, city lists and point tables.

Every job is a lazy Spark DataFrame plan built from built-in column expressions:
nothing is collected to the driver and no Python code runs per row.

Subpackages:
    functions  -- column expressions (Java-style trimming and splitting, time tokens,
                  category words, race keys, city line fields)
    sources    -- readers for the raw tables and folders, the point generator, text sinks
    operators  -- generic cores: per-group top-k, banding, cumulative standings, sketches
    plans      -- the queries, one function of (spark, tables_dir) per query
    streaming  -- checkpointed Structured Streaming and incremental jobs
"""

__version__ = "0.1.0"
