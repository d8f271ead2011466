"""Cloud-spend analytics on Apache Spark.

* ``sources``: table schemas, the snapshot reader and the warehouse of stored tables
* ``functions``: column expressions for dates, money, ids, masking and exact statistics
* ``models``: the per-project statistical models, as column functions
* ``operators``: ``DataFrame -> DataFrame`` transformations that handle all projects at once
* ``plans``: restartable batch ETL jobs
* ``streaming``: jobs that incrementally update warehouse tables as records arrive
* ``queries``: every report and job as a function of a session and a snapshot folder
"""

__version__ = "0.1.0"
