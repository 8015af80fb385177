"""tradeledger: the books of a commodity trading business as Spark jobs.

The package keeps purchases, sales, stock and payments of a business that
buys, stores and sells commodities.  Every job is a function from DataFrames
to DataFrames:

* ``sources``    typed scans of the book tables and the request log, sinks.
* ``functions``  column expressions: money arithmetic, units, periods, text.
* ``operators``  reports, ledgers, posting and settlement, data quality.
* ``plans``      multi-step jobs: the dashboard, SQL views, applying the log.
* ``streaming``  Structured Streaming twins of the posting and settlement jobs.
"""

from tradeledger.sources.books import Books, load_books

__all__ = ["Books", "load_books"]
