"""tillroll: batch and streaming analytics for retail invoice lines on Apache Spark.

Raw invoice lines are landed as dated batches, typed and cleaned by declarative rules,
gated by data-quality suites and published as gold marts. Every step is a lazy
``DataFrame -> DataFrame`` function; only the jobs in :mod:`tillroll.plans` and
:mod:`tillroll.streaming` trigger actions and write files.
"""

__version__ = "0.1.0"
