"""Order analytics on Spark: intake, catalog enrichment and hourly product sales.

Orders arrive as JSON bodies (bulk submissions) or as records of an ``orders``
message topic.  They are validated, enriched from a product catalog into an
``enriched-orders`` topic, exploded into one item per product occurrence and
folded into an hourly per-product sales table (units sold, exact total paid,
latest price) with a five-minute grace period for late items.  The same
DataFrame functions serve batch replays and Structured Streaming jobs.

Layout:

* ``functions`` - column expressions (JSON decoding, windows, ordering keys).
* ``sources``   - readers and writers for tables and topic captures.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - batch jobs composed from operators.
* ``streaming`` - Structured Streaming jobs and the tables they keep.
"""

from salesledger.config import LedgerConfig

__all__ = ["LedgerConfig"]
