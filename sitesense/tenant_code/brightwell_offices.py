"""Where a reading was taken: its room, or its grid cell such as ``3-0-7``."""

import pyarrow.compute as pc


def transform(readings):
    x, y, z = (pc.cast(readings[axis], "string") for axis in "xyz")
    return pc.coalesce(readings["room"], pc.binary_join_element_wise(x, y, z, "-"))
