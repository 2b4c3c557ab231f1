"""Pure-Python reference implementations used to verify the Spark jobs."""

import json
import math
import re
import statistics

from peerscreen.functions.text import WHITE_SPACE

METRIC_KEYS = [
    ["trailingPE", "forwardPE"],
    ["marketCap"],
    ["trailingEps", "forwardEps"],
    ["priceToBook"],
]
METRIC_KEYS += [["dividendYield"]]


def read(text):
    """Parse text as a JSON object, returning None if it is invalid or not an object."""
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_strict_json(text):
    def reject_constant(constant):
        raise AssertionError(f"{constant} is not strict JSON")

    return json.loads(text, parse_constant=reject_constant)


def number(value):
    """Convert a JSON value to a finite float, returning None if that is not possible."""
    text = str(int(value)) if isinstance(value, bool) else str(value).strip(WHITE_SPACE)
    is_decimal = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def metrics(payload):
    pe, *others = (
        number(next((payload[k] for k in keys if payload.get(k) is not None), None))
        for keys in METRIC_KEYS
    )
    return (pe if pe and pe > 0 else None, *others)


def sanitize_payload(text):
    """Return the parsed payload with non-finite values set to None, and the number of values replaced."""
    payload, n_nulled = read(text) or {}, 0
    containers = [payload]
    for container in containers:
        for key, value in list(
            container.items() if isinstance(container, dict) else enumerate(container)
        ):
            if isinstance(value, (dict, list)):
                containers.append(value)
            elif _is_non_finite(value):
                container[key] = None
                n_nulled += 1
    return payload, n_nulled


def _is_non_finite(value):
    if isinstance(value, str):
        return re.fullmatch(
            "nan|[+-]?inf(inity)?", value.strip(WHITE_SPACE), re.IGNORECASE | re.ASCII
        )
    return value is not None and number(value) is None


def leaves(payload):
    """Yield (path, depth, type, text, number) for each scalar and empty container in the payload."""
    types = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    nodes = [("", 0, payload)]
    for path, depth, value in nodes:
        if isinstance(value, (dict, list)) and (value or not depth):
            for key, child in (
                value.items() if isinstance(value, dict) else enumerate(value)
            ):
                nodes.append(
                    (
                        f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}",
                        depth + 1,
                        child,
                    )
                )
        else:
            text = value if isinstance(value, str) else None
            yield path, depth, types.get(type(value), "number"), text, number(value)


def ticker(code):
    return (
        None
        if code is None
        else code.strip(WHITE_SPACE) + ("" if "." in code else ".AX")
    )


def get_latest_per_ticker(rows, *order_by):
    sorted_rows = sorted(rows, key=lambda row: [row[column] for column in order_by])
    return {row["ticker"]: row for row in sorted_rows if row["ticker"] is not None}


def compute_sigma_clipped_stats(values):
    """Apply iterative 3-sigma clipping.

    Return the original count and mean, the clipped count, mean and maximum, and the number of iterations.
    """
    inliers, n_iterations = values, 0
    while True:
        mean, stddev = statistics.mean(inliers), statistics.pstdev(inliers)
        remaining = [value for value in inliers if abs(value - mean) <= 3 * stddev]
        if remaining == inliers:
            return (
                len(values),
                statistics.mean(values),
                len(inliers),
                mean,
                max(inliers),
                n_iterations,
            )
        inliers, n_iterations = remaining, n_iterations + 1
