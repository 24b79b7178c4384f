"""plateboard: cuisine leaderboards from restaurant reviews, built on Spark.

The package turns scored reviews into ranked leaderboards.  Every job is a
DataFrame plan (Spark SQL / Catalyst) or a Structured Streaming query; the
same scoring, threshold and ranking operators serve the static archive, each
micro-batch of a file feed, and tumbling or sliding windows of batches.

Sub-packages:

* ``functions`` - column expressions: negative flag, signed points, ratios.
* ``sources``   - readers for the review archive, the JSON-lines feed and text folders,
                  plus the JSON-lines validation job (ingest, quarantine, strict mode).
* ``operators`` - reusable DataFrame -> DataFrame steps: summaries, thresholds,
                  qualification, ranking, tick windows, approximate counts, sinks.
* ``plans``     - end-to-end batch jobs built from the operators.
* ``streaming`` - Structured Streaming jobs over a watched folder of feed files.
"""

from plateboard.functions.scoring import (
    NEGATIVE_LABEL,
    DEFAULT_LIMIT_PCT,
    DEFAULT_TOP_K,
)

__all__ = ["NEGATIVE_LABEL", "DEFAULT_LIMIT_PCT", "DEFAULT_TOP_K"]
