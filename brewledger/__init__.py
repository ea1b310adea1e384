"""brewledger: a Spark warehouse for café point-of-sale feeds.

It lands dirty CSV exports with a keyed upsert, cleans and types them, overlays
manual corrections while recording where each total came from, builds a star
schema with unknown members, publishes daily sales marts and runs the
warehouse's data tests.  Every step is a DataFrame function, so Catalyst plans
the whole flow and nothing is collected on the driver.
"""

__all__ = ["schema"]
