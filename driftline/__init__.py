"""driftline: Spark-native analytics for edge lists, a movie property graph,
traffic-sensor streams, social-post streams and machine monitor logs.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst can prune, push down and plan it.
Whole jobs that read tables, write their outputs and return a result live in
``driftline.plans``; streaming forms live in ``driftline.streaming``.
"""

__version__ = "0.1.0"
