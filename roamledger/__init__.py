"""roamledger: usage attribution, pricing and margin analytics for prepaid roaming data plans on Spark.

The library is a set of DataFrame -> DataFrame operators (``roamledger.operators``), column
expression helpers (``roamledger.functions``), readers and writers (``roamledger.sources``),
whole-run flows and named jobs (``roamledger.plans``) and a file-stream ingest
(``roamledger.streaming``).
"""

__version__ = "0.1.0"
