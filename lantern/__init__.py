"""lantern: word frequency, movie ranking and emerging-topic analytics on Spark.

The package is a set of ``DataFrame -> DataFrame`` transforms and ``Column``
helpers, grouped by layer:

* ``functions``: column expressions (tokenizers, catalog parsing, post fields,
  sentiment labels), all built-in Spark expressions evaluated in the JVM;
* ``operators``: reusable transforms over DataFrames (counts, joins, rankings,
  windows, sentiment scoring);
* ``sources``: fixed-schema readers and the file and table sinks;
* ``plans``: whole queries and jobs over a folder of input tables;
* ``streaming``: the same transforms run incrementally with Structured Streaming.
"""

__version__ = "0.1.0"
