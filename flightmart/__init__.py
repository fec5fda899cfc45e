"""flightmart: curation, incremental loading and reporting of flight records
on Spark.

Flights, carriers and airports are read with fixed schemas, joined into one
45-column curated table, loaded in full or past a stored date mark under a
run ledger and a failure log, and reported on: monthly traffic, on-time
performance, delays, cancellation reasons and routes flown only once.
"""

from flightmart.plans.curate import curate_flights

__all__ = ["curate_flights"]
