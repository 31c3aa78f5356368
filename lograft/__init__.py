"""lograft: log analytics on Spark.

Reads log lines from files, archives and message topics; cleans, masks and
tokenizes them; keeps word counts and their changelogs; and mines recurring
message templates with a fixed-depth prefix-tree miner, in batch and as
Structured Streaming jobs.  Every job is a DataFrame plan, so Catalyst does
the pruning, pushdown and shuffles; Python runs only inside Arrow-batched
pandas stages where an order-dependent state machine is required.
"""

__version__ = "0.1.0"
