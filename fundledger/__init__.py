"""Fund-accounting analytics on Spark.

The library turns a city's chart of accounts, journal postings and project
transactions into budget-versus-actual reports, category statements, project
listings and ledger checks.  Every job is a lazy DataFrame plan: filters and
projections reach the Parquet scan, aggregations are partial before they
shuffle, and the one account that can hold a large share of all postings is
split across tasks instead of landing on one.
"""

from fundledger.sources.ledger import Ledger, read_ledger

__all__ = ["Ledger", "read_ledger"]
