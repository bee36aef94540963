"""basketlens: purchase-event analytics on Apache Spark.

The library lands a purchase event stream in day-partitioned tables, maps buyer
IPv4 addresses to countries through CIDR blocks with a scalable range join, ranks
categories, products and countries by purchases or spending, and exports reports to
text tables and JDBC databases.  Every operator takes and returns DataFrames, so
Catalyst plans the whole job and the work runs on the executors.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
