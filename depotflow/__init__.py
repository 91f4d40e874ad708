"""depotflow: route-sales master data, daily facts, change audit and history on Spark.

The library turns the raw operational tables of a multi-tenant route-sales
system (depots, van routes, sellers, shops, products, van loads, pre-sale
orders, credit invoices) into curated master datasets, daily fact slices,
a catalogue change log and dated snapshots.  Every dataset is a pure
``DataFrame -> DataFrame`` plan; writes happen at the edge through
``depotflow.sources.sinks``.
"""

from depotflow.context import Codes, RunContext

__all__ = ["Codes", "RunContext"]
