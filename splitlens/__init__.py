"""splitlens: A/B-test analytics for web shops on Apache Spark.

The package joins nested web-analytics events to versioned CRM order
documents, cleans the result (stale order versions, missing-value
spellings, users seen in both groups, failed checkout attempts) and reports
funnels, unit economics, sample-ratio checks and significance tests.

Every operator is a ``DataFrame -> DataFrame`` transformation built from
Spark's own expressions, so Catalyst plans it and the same code runs on a
laptop or a cluster.
"""

__version__ = "0.1.0"
