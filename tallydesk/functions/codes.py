"""Code mapping, row hashing and composite keys."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydesk.election import STATE_DEM, STATE_GOP, WIRE_DEM, WIRE_GOP


def map_codes(
    code: Column, mapping: Mapping[str, str | int], default: Column | str | None = None
) -> Column:
    """Look up the code in `mapping`, falling back to `default`."""
    return F.coalesce(
        *[F.when(code == key, value) for key, value in mapping.items()], F.lit(default)
    )


def party_code(party: Column) -> Column:
    """Normalize state and wire major-party codes to `D` or `R`, leaving other parties unchanged."""
    return map_codes(
        party,
        {STATE_DEM: "D", WIRE_DEM: "D", STATE_GOP: "R", WIRE_GOP: "R"},
        default=party,
    )


def wire_party(state_party: Column) -> Column:
    """Map a state feed's major-party code to its wire abbreviation, or null for other parties."""
    return map_codes(state_party, {STATE_DEM: WIRE_DEM, STATE_GOP: WIRE_GOP})


def row_hash(expressions: Iterable[str]) -> Column:
    """Compute a null-safe 64-bit hash. Plain xxhash64 gives (null, x) and (x, null) the same hash."""
    return F.expr(
        f"xxhash64({', '.join(f'isnull({expr}), {expr}' for expr in expressions)})"
    )


def composite_key(*parts: Column) -> Column:
    """Concatenate the parts into a single lookup key, treating nulls as empty strings."""
    return F.concat_ws("", *parts)
