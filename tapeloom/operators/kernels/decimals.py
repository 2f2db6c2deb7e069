"""Format doubles as the shortest round-trip decimals, which JVM formatting does not guarantee."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def join_decimals(lists: pa.ListArray, separator: str) -> pa.Array:
    """Join each list's numbers into a string, without exponents. Book values repeat, so each is formatted once."""
    encoded = lists.flatten().dictionary_encode()
    formatted = pa.array(
        [
            np.format_float_positional(value, trim="-")
            for value in encoded.dictionary.to_numpy()
        ],
        "string",
    )
    offsets = pc.subtract(lists.offsets, lists.offsets[0])
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, formatted.take(encoded.indices)), separator
    )
