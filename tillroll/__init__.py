"""tillroll: retail invoice-line analytics on Spark.

Every report is a plain ``DataFrame -> DataFrame`` function that chains with
``DataFrame.transform``; the caller owns the ``SparkSession``.  Sub-packages:

* ``functions``  column expressions (money rounding, line classes, text parsing)
* ``operators``  reusable distributed building blocks (global ranking, top-k,
  distinct counting, basket mining, FIFO matching)
* ``sources``    readers and writers (typed invoice lines, landed CSV extracts,
  zipped workbooks, report sinks)
* ``plans``      the reports and jobs built from the above
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
