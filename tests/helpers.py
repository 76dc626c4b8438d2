import math


def normalise(rows, places=6):
    """Rows as sorted tuples with floats rounded, for order-insensitive comparison."""
    out = []
    for r in rows:
        t = []
        for v in r:
            if isinstance(v, float):
                v = None if math.isnan(v) else round(v, places)
            if hasattr(v, "isoformat") and not isinstance(v, str):
                v = v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
            t.append(v)
        out.append(tuple(t))
    return sorted(out, key=lambda x: tuple((v is None, str(v)) for v in x))
