"""The number of the dock or bay that a reading was taken in: ``4`` for ``dock 4``."""

import pyarrow.compute as pc


def transform(readings):
    number = pc.struct_field(pc.extract_regex(readings["room"], r"(?P<number>[0-9]+)$"), "number")
    return [ValueError("the room has no number") if n is None else n for n in number.to_pylist()]
