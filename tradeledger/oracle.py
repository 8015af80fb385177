"""Reference SQL for the reports, gathered by report name.

Each statement is a plain SQL restatement of a report over the book tables
registered as views under their own names; tests run it in DuckDB and
compare with the Spark job.  The statements live beside the jobs they
restate; this module only collects them.
"""

from tradeledger.operators import ledger as _ledger
from tradeledger.operators import margins as _margins
from tradeledger.operators import reports as _reports
from tradeledger.operators import statements as _statements

ORACLE_SQL: dict[str, str] = {
    name[:-4].lower(): sql
    for module in (_reports, _ledger, _statements, _margins)
    for name, sql in vars(module).items()
    if name.endswith("_SQL") and isinstance(sql, str)
}
