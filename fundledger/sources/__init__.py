"""Reading the ledger tables, as batch DataFrames or as streams."""

from fundledger.sources.ledger import Ledger, read_ledger, read_table, stream_table

__all__ = ["Ledger", "read_ledger", "read_table", "stream_table"]
