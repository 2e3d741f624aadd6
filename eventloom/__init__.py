"""eventloom: keyed event analytics on Spark SQL and Structured Streaming.

The library is a set of plain ``DataFrame -> DataFrame`` operators for sensor,
taxi and text event data (parsing, routing, running aggregates, time and count
windows, late data, stateful alerts, enrichment joins, geospatial jobs and user
functions), plus sources, sinks and streaming runners around them.  Jobs in
``eventloom.plans`` compose the operators over stored tables.
"""

__version__ = "0.1.0"
