"""Named queries that expose every library result as a function of ``(spark, data_dir)``.

``data_dir`` contains the input tables. Queries that write tables use a new directory under
``spark.checkpoint.dir`` and log its path at INFO level. To persist a warehouse in a custom location,
use ``macrotide.jobs`` instead.
"""
