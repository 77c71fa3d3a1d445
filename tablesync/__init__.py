"""tablesync: load user tables from activity events and keep their replicas in sync.

The library is a set of DataFrame -> DataFrame operators plus the jobs that compose them:

* ``sources``   reading JSON lines, versioned file tables and message logs (batch or stream);
* ``functions`` column expressions for strict JSON checks, text rules and file landing times;
* ``operators`` flattening, multiset reconciliation, table contracts, change-data-capture folds
  and message decoding;
* ``plans``     batch jobs that read the input tables from a folder and run an operator chain;
* ``streaming`` Structured Streaming jobs over the message log and the change feed.

Every job takes the caller's ``SparkSession``; nothing here starts a session of its own.
"""

__version__ = "0.1.0"
