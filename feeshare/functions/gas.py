"""Gas prices used to weigh computation against storage."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gas charged per use of each priced builtin, keyed by the counter name as the
# node reports it.
BUILTIN_GAS_WEIGHTS = {
    "pedersen_builtin": Decimal("0.32"),
    "range_check_builtin": Decimal("0.16"),
    "bitwise_builtin": Decimal("0.64"),
    "poseidon_builtin": Decimal("0.32"),
    "ecdsa_builtin": Decimal("20.48"),
    "ec_op_builtin": Decimal("10.24"),
    "keccak_builtin": Decimal("20.48"),
}

# Default gas per Cairo step and per storage write.
GAS_PER_STEP = Decimal("0.01")
GAS_PER_DIFF = 1024

WEIGHT_TYPE = "decimal(6,2)"
GAS_TYPE = "decimal(38,2)"


def builtin_weight(name: Column | str, weights: dict | None = None) -> Column:
    """Gas per use of the named builtin; null for names that are not priced."""
    name = F.col(name) if isinstance(name, str) else name
    weights = BUILTIN_GAS_WEIGHTS if weights is None else weights
    pairs = []
    for key, value in weights.items():
        pairs += [F.lit(key), F.lit(Decimal(str(value))).cast(WEIGHT_TYPE)]
    return F.element_at(F.create_map(*pairs), name)


PRICE_TYPE = "decimal(12,6)"


def exact(value) -> Column:
    """A price as an exact decimal (0.01 stays 0.01, not a float); a column
    is taken as it is."""
    if isinstance(value, Column):
        return value
    return F.lit(Decimal(str(value)))
