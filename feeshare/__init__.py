"""Fee attribution for a smart-contract chain, written as Spark DataFrame jobs.

The package turns raw call traces, transactions and stored state updates into
per-contract fee amounts: each call's own computation is derived from its
inclusive step count, storage writes are counted per block, and every block's
fee is split between computation (L2) and storage (L1) in proportion to gas,
then shared among the contracts of the block.  Audits check coverage,
duplicates and fee conservation, and the ranked report can be labelled with
names from stored explorer lookups.

Modules:

* ``functions`` - column expressions (addresses, call paths, gas weights) and
  ranking helpers.
* ``sources`` - declared schemas, scans, payload parsing, CSV and stage-table
  readers and writers.
* ``operators`` - DataFrame-to-DataFrame steps of the attribution.
* ``plans`` - multi-step jobs: stage loads, the report, and one entry function
  per query that reads a folder of Parquet tables.
* ``streaming`` - Structured Streaming versions of the storage load and of the
  fee attribution.
"""

__version__ = "0.1.0"
