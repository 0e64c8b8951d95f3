import math


def norm(value, places=6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if hasattr(value, "isoformat"):
        return value.isoformat()[:19].replace("T", " ")
    return value


def canonical(rows, places=6):
    out = [tuple(norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
