"""berth: a Spark-native warehouse for container-terminal events.

Daily feeds of shipping-container events (load, discharge, gate-out, empty
return) are landed as raw text, cleaned and deduplicated with every reject kept,
resolved against a star schema with a versioned container dimension, assembled
into cycles and priced as demurrage and detention against progressive tariffs.
Quality checks gate the load, and a set of reports (rankings, running totals,
streaks, measures) is served from the priced charges.

Every operator is a plain ``DataFrame -> DataFrame`` function; storage,
pipeline and streaming entry points live in ``sources``, ``plans`` and
``streaming``.
"""

__version__ = "0.1.0"
