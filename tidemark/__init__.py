"""tidemark: hash-based change capture into append-only history tables, on Spark.

Each load fingerprints every row of a source export (an MD5 or 64-bit hash of the
business key and of the attribute values), appends only versions the history has
never held, and the temporal readers answer current-version, point-in-time and
type-2 interval questions over that history.  Everything is expressed with the
DataFrame API so Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
